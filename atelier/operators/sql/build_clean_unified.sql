WITH equipments AS (
  WITH equipments AS (SELECT * REPLACE (
    upper(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g')) AS equipment_id,
    coalesce(installation_date, CAST(try_strptime(regexp_extract(json_extract_string(_rescued_data, '$.installation_date'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y') AS DATE)) AS installation_date,
    coalesce(list_filter(['Critique', 'Important', 'Standard'], lambda x: strip_accents(lower(x)) = strip_accents(lower(regexp_replace(criticality, '^\s+|\s+$', '', 'g'))))[1], regexp_replace(criticality, '^\s+|\s+$', '', 'g')) AS criticality,
    coalesce(list_filter(['En service', 'En maintenance', 'Arrêté', 'Hors service'], lambda x: strip_accents(lower(x)) = strip_accents(lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))))[1], regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status) FROM main.equipments)
  {{latest_equipment_state}}),
work_orders AS (
  WITH work_orders AS (SELECT * REPLACE (
    upper(regexp_replace(work_order_id, '^\s+|\s+$', '', 'g')) AS work_order_id,
    upper(regexp_replace(equipment_id, '^\s+|\s+$', '', 'g')) AS equipment_id,
    upper(regexp_replace(assigned_technician, '^\s+|\s+$', '', 'g')) AS assigned_technician,
    coalesce(creation_date, CAST(try_strptime(regexp_extract(json_extract_string(_rescued_data, '$.creation_date'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y') AS DATE)) AS creation_date,
    coalesce(planned_date, CAST(try_strptime(regexp_extract(json_extract_string(_rescued_data, '$.planned_date'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y') AS DATE)) AS planned_date,
    coalesce(completion_date, CAST(try_strptime(regexp_extract(json_extract_string(_rescued_data, '$.completion_date'), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y') AS DATE)) AS completion_date,
    coalesce(estimated_hours, TRY_CAST(replace(regexp_extract(json_extract_string(_rescued_data, '$.estimated_hours'), '^(-?[0-9]+([.,][0-9]+)?)( €)?$', 1), ',', '.') AS DOUBLE)) AS estimated_hours,
    coalesce(actual_hours, TRY_CAST(replace(regexp_extract(json_extract_string(_rescued_data, '$.actual_hours'), '^(-?[0-9]+([.,][0-9]+)?)( €)?$', 1), ',', '.') AS DOUBLE)) AS actual_hours,
    coalesce(list_filter(['Maintenance préventive', 'Maintenance corrective', 'Inspection', 'Amélioration', 'Maintenance conditionnelle'], lambda x: strip_accents(lower(x)) = strip_accents(lower(regexp_replace(work_order_type, '^\s+|\s+$', '', 'g'))))[1], regexp_replace(work_order_type, '^\s+|\s+$', '', 'g')) AS work_order_type,
    coalesce(list_filter(['Terminé', 'En cours', 'Planifié', 'Annulé'], lambda x: strip_accents(lower(x)) = strip_accents(lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))))[1], regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
    coalesce(list_filter(['Très urgent', 'Urgent', 'Normal', 'Faible'], lambda x: strip_accents(lower(x)) = strip_accents(lower(regexp_replace(priority, '^\s+|\s+$', '', 'g'))))[1], regexp_replace(priority, '^\s+|\s+$', '', 'g')) AS priority) FROM main.work_orders)
  {{latest_work_order_state}}),
interventions AS (
  WITH interventions AS (SELECT * REPLACE (
    upper(regexp_replace(intervention_id, '^\s+|\s+$', '', 'g')) AS intervention_id,
    upper(regexp_replace(work_order_id, '^\s+|\s+$', '', 'g')) AS work_order_id,
    coalesce(duration_hours, TRY_CAST(replace(regexp_extract(json_extract_string(_rescued_data, '$.duration_hours'), '^(-?[0-9]+([.,][0-9]+)?)( €)?$', 1), ',', '.') AS DOUBLE)) AS duration_hours,
    coalesce(parts_cost, TRY_CAST(replace(regexp_extract(json_extract_string(_rescued_data, '$.parts_cost'), '^(-?[0-9]+([.,][0-9]+)?)( €)?$', 1), ',', '.') AS DOUBLE)) AS parts_cost,
    coalesce(labor_cost, TRY_CAST(replace(regexp_extract(json_extract_string(_rescued_data, '$.labor_cost'), '^(-?[0-9]+([.,][0-9]+)?)( €)?$', 1), ',', '.') AS DOUBLE)) AS labor_cost,
    coalesce(list_filter(['Réparation', 'Remplacement de pièce', 'Réglage', 'Contrôle', 'Graissage', 'Diagnostic', 'Nettoyage', 'Soudure'], lambda x: strip_accents(lower(x)) = strip_accents(lower(regexp_replace(intervention_type, '^\s+|\s+$', '', 'g'))))[1], regexp_replace(intervention_type, '^\s+|\s+$', '', 'g')) AS intervention_type) FROM main.interventions)
  {{dedupe_interventions}})
{{maintenance_unified}}

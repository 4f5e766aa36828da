SELECT intervention_id, work_order_id, intervention_type, started_at, duration_hours, parts_cost, labor_cost, _ingested_at AS last_ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, intervention_id DESC NULLS LAST, work_order_id DESC NULLS LAST, intervention_type DESC NULLS LAST, started_at DESC NULLS LAST, duration_hours DESC NULLS LAST, parts_cost DESC NULLS LAST, labor_cost DESC NULLS LAST) AS rn
  FROM interventions WHERE intervention_id IS NOT NULL) WHERE rn = 1

SELECT equipment_id, installation_date, criticality, age_years, age_category, criticality_score FROM ({{enriched_equipment}})

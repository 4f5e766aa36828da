SELECT intervention_type, count(*) AS count FROM interventions GROUP BY intervention_type ORDER BY count DESC, intervention_type NULLS FIRST

SELECT *,
       CAST(round(CAST(CAST(CAST((DATE '2025-07-01' - installation_date) / 365.25 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS age_years,
       CASE WHEN CAST(round(CAST(CAST(CAST((DATE '2025-07-01' - installation_date) / 365.25 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) < 2 THEN 'Neuf'
            WHEN CAST(round(CAST(CAST(CAST((DATE '2025-07-01' - installation_date) / 365.25 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) < 5 THEN 'Récent'
            WHEN CAST(round(CAST(CAST(CAST((DATE '2025-07-01' - installation_date) / 365.25 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) < 10 THEN 'Mature'
            ELSE 'Ancien' END AS age_category,
       CAST(CASE criticality WHEN 'Critique' THEN 3 WHEN 'Important' THEN 2 ELSE 1 END AS INTEGER) AS criticality_score
FROM equipments

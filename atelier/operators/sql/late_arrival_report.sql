WITH b AS (
  SELECT CASE WHEN started_at IS NULL THEN 'unknown'
              WHEN CAST(_ingested_at AS DATE) - CAST(started_at AS DATE) < 0 THEN 'negative'
              WHEN CAST(_ingested_at AS DATE) - CAST(started_at AS DATE) <= 2 THEN '0-2'
              WHEN CAST(_ingested_at AS DATE) - CAST(started_at AS DATE) <= 7 THEN '3-7'
              WHEN CAST(_ingested_at AS DATE) - CAST(started_at AS DATE) <= 30 THEN '8-30'
              ELSE '31+' END AS lag_band FROM interventions)
SELECT lag_band, count(*) AS row_count, CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (count(*)) / NULLIF(sum(count(*)) OVER (), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct FROM b GROUP BY lag_band

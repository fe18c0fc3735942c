-- late_arrival_report: reference result in DuckDB SQL over the input tables registered as views.
SELECT facility_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(discharge_at) > 86400000000) AS BIGINT) AS late,
  CAST(max(epoch_us(received_at) - epoch_us(discharge_at)) AS DOUBLE) / 3600000000 AS max_delay_hours
FROM ed_visits GROUP BY 1

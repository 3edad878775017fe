-- Feed handles per queueing hour: all, unacknowledged, and mean wait of acknowledged ones (DuckDB).
SELECT date_trunc('hour', timezone('UTC', queued_at)) AS hour, count(*) AS handles, count(*) FILTER (WHERE acked_at IS NULL) AS unsent,
  avg((epoch_us(acked_at) - epoch_us(queued_at)) / 1e6) FILTER (WHERE acked_at IS NOT NULL) AS avg_wait_s
FROM feed_handles GROUP BY 1

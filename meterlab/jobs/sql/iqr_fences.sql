-- Each home's quartiles and fences of interval consumption.
-- uses: meter_deltas
SELECT home_id, quantile_cont(energy, 0.25) AS q1, quantile_cont(energy, 0.75) AS q3,
  q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM meter_deltas GROUP BY home_id

-- Long runs of zeros replaced by interpolation, then smoothed.
-- uses: meter_deltas
WITH islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY home_id, energy = 0 ORDER BY seq) AS island FROM meter_deltas
), marked AS (
  SELECT *, energy = 0 AND count(*) OVER (PARTITION BY home_id, energy = 0, island) >= 10 AS masked FROM islands
), known AS (
  SELECT home_id, seq, energy FROM marked WHERE NOT masked
), bridged AS (
  SELECT m.row_id, m.home_id, m.ts, m.energy, m.masked,
    if(masked, coalesce(a.energy + (b.energy - a.energy) * (m.seq - a.seq)
      / (b.seq - a.seq), a.energy, b.energy, 0), m.energy)
      AS repaired
  FROM marked m
  ASOF LEFT JOIN known a ON a.home_id = m.home_id AND a.seq < m.seq
  ASOF LEFT JOIN known b ON b.home_id = m.home_id AND b.seq > m.seq
)
SELECT *, avg(repaired) OVER (PARTITION BY home_id ORDER BY ts, row_id ROWS 2 PRECEDING) AS smoothed FROM bridged

-- Every finite value of the four fenced measures.
-- uses: usable_readings meter_deltas
SELECT measure, value FROM usable_readings UNPIVOT (value FOR measure IN (reading, temperature, humidity))
UNION ALL SELECT 'energy', energy FROM meter_deltas WHERE isfinite(energy)

-- The streamed table ends up equal to the batch one.
-- uses: daily_consumption
SELECT * FROM daily_consumption

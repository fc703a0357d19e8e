-- The forest job's samples, with their regions.
-- uses: forest_clean_energy samples(home_clean_energy=forest_clean_energy)
WITH homes AS (
  SELECT DISTINCT home_id, coalesce(region, 'Unknown') AS region
  FROM forest_clean_energy LEFT JOIN home_regions USING (home_id)
), named AS (
  SELECT *, list_sort(list_distinct(list(region) OVER ())) AS region_names FROM homes
)
SELECT samples.* EXCLUDE (past_diff_1, past_diff_7, split, fold), if(region = 'Hills', temperature, 0) AS region_temp,
  if(region = 'Plains', is_weekday, 0) AS region_weekday, region, region_names,
  [(name = region)::INT FOR name IN region_names] AS region_flags, split, fold
FROM samples JOIN named USING (home_id) WHERE split != 'small'

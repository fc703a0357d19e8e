-- Each record's date, read day first and in the standard way, and its time of day; null where invalid.
WITH text AS (
  SELECT row_id, lower(trim(date_raw, ' ')) AS d, lower(trim(time_raw, ' ')) AS t FROM raw_readings
), fields AS (
  SELECT row_id, t,
    regexp_extract(d, '^([0-9]+)([-/. ])([0-9]{1,2}|[a-z]+)([-/. ])([0-9]+)$', ['a', 'gap1', 'b', 'gap2', 'c']) AS f,
    regexp_extract(t, '^([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?(?: ?([ap])m)?$', ['h', 'm', 's', 'half']) AS clock
  FROM text
), numbers AS (
  SELECT row_id, length(f.a) = 4 AS year_first,
    CASE WHEN f.gap1 != f.gap2 THEN NULL
         WHEN year_first AND length(f.c) <= 2 THEN TRY_CAST(f.a AS INT)
         WHEN length(f.a) <= 2 AND length(f.c) = 4 THEN TRY_CAST(f.c AS INT)
         WHEN length(f.a) <= 2 AND length(f.c) = 2 THEN 2000 + TRY_CAST(f.c AS INT) END AS y,
    TRY_CAST(if(year_first, f.b, f.a) AS INT) AS d,
    if(year_first, TRY_CAST(f.c AS INT), coalesce(TRY_CAST(f.b AS INT), month(try_strptime(f.b, ['%B', '%b'])))) AS m,
    TRY_CAST(clock.h AS INT) AS h,
    CASE WHEN t = '' THEN 0
         WHEN clock.half = '' AND h <= 23 THEN h
         WHEN clock.half != '' AND h BETWEEN 1 AND 12 THEN h % 12 + if(clock.half = 'p', 12, 0) END * 3600
      + coalesce(TRY_CAST(clock.m AS INT), 0) * 60 + coalesce(TRY_CAST(clock.s AS INT), 0) AS seconds
  FROM fields
)
SELECT row_id, to_seconds(seconds) AS time_of_day,
  try(make_date(nullif(y, 0), if(m > 12, d, m), if(m > 12, m, d))) AS day_first,
  if(year_first, try(make_date(nullif(y, 0), d, m)), day_first) AS standard_day
FROM numbers

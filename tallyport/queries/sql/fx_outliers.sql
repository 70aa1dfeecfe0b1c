SELECT *, quantile_disc(fx, 0.5) OVER same_day AS median_fx, count(*) OVER same_day AS day_count,
    fx::DOUBLE / median_fx::DOUBLE AS ratio
FROM (
    SELECT DISTINCT country, entry_date, entry_no, fx FROM dated_declarations
    WHERE country IS NOT NULL AND entry_no IS NOT NULL AND fx > 0
)
WINDOW same_day AS (PARTITION BY country, entry_date)
QUALIFY abs(fx - median_fx) > 0.03 * median_fx

WITH accepted AS (
  SELECT trim(commodity_code) AS code, try_cast(price_date AS DATE) AS day, price_value, ingested_at,
         trim(source) AS source
  FROM price_landing
  WHERE regexp_full_match(price_date, '\d{4}-\d{2}-\d{2}') AND isfinite(price_value)
    AND try_cast(price_date AS DATE) IS NOT NULL
), daily AS (
  SELECT code, day, price_value
  FROM accepted
  WHERE code IN ('WTI', 'BRENT', 'RBOB', 'HO')
  QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY ingested_at DESC, source, price_value DESC) = 1
), prices AS (
  SELECT day, max(price_value) FILTER (code = 'WTI') AS wti, max(price_value) FILTER (code = 'BRENT') AS brent,
         max(price_value) FILTER (code = 'RBOB') AS rbob, max(price_value) FILTER (code = 'HO') AS ho
  FROM daily
  WHERE price_value <> 0
  GROUP BY day
), margins AS (
  SELECT day, brent - wti AS brent_premium, 42 * rbob - wti AS gasoline_margin, 42 * ho - wti AS distillate_margin,
         (2 * (42 * rbob - wti) + (42 * ho - wti)) / 3 AS margin_321
  FROM prices
)
SELECT a.day AS price_date, any_value(a.brent_premium) AS brent_premium,
       any_value(a.gasoline_margin) AS gasoline_margin, any_value(a.distillate_margin) AS distillate_margin,
       any_value(a.margin_321) AS margin_321,
       100.0 * count(*) FILTER (a.margin_321 - b.margin_321 > 0.000001)
         / nullif(count(b.margin_321) FILTER (a.margin_321 IS NOT NULL), 0) AS year_rank_pct
FROM margins a LEFT JOIN margins b ON b.day BETWEEN a.day - 365 AND a.day - 1
GROUP BY a.day

WITH t AS (
    SELECT commodity_id, trim(code) AS code, name, energy_type, current_price, unit, eia_series_id, updated_at
    FROM energy_commodities
    WHERE energy_type IN ('Crude Oil', 'Natural Gas', 'Gasoline', 'Heating Oil', 'Electricity', 'Renewable',
                          'Nuclear', 'Coal')
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY updated_at DESC,
                                     current_price DESC NULLS LAST, name DESC, commodity_id DESC,
                                     energy_type DESC, unit DESC NULLS LAST,
                                     eia_series_id DESC) AS rn
        FROM t WHERE code <> '')
    WHERE rn = 1
),
seed(commodity_id, code, name, energy_type, current_price, unit, eia_series_id, updated_at) AS (VALUES
    ('NRG_WTI', 'WTI', 'West Texas Intermediate', 'Crude Oil', 0.0, 'USD/barrel', 'PET.RWTC.D', NULL::TIMESTAMPTZ),
    ('NRG_BRENT', 'BRENT', 'Brent Crude', 'Crude Oil', 0.0, 'USD/barrel', 'PET.RBRTE.D', NULL),
    ('NRG_HH', 'HH', 'Henry Hub Natural Gas', 'Natural Gas', 0.0, 'USD/MMBtu', 'NG.RNGWHHD.D', NULL),
    ('NRG_RBOB', 'RBOB', 'RBOB Gasoline', 'Gasoline', 0.0, 'USD/gallon', 'PET.EER_EPMRU_PF4_YCG_DPG.D', NULL),
    ('NRG_HO', 'HO', 'No. 2 Heating Oil', 'Heating Oil', 0.0, 'USD/gallon', 'PET.EER_EPD2F_PF4_Yhou_DPG.D', NULL),
    ('NRG_URANIUM', 'URANIUM', 'Uranium U3O8', 'Nuclear', 0.0, 'USD/lb', '', NULL))
SELECT CASE WHEN commodity_id = '' THEN 'NRG_' || code ELSE commodity_id END AS commodity_id, code, name,
       energy_type, coalesce(current_price, 0.0) AS current_price, coalesce(unit, 'USD/barrel') AS unit,
       eia_series_id, updated_at
FROM best
UNION ALL
SELECT * FROM seed WHERE code NOT IN (SELECT code FROM best)

-- Parsed concrete lines with strength as label beside the eight features.
SELECT line_id, csMPa AS label, cement, slag, flyash, water, superplasticizer, coarseaggregate, fineaggregate, age
FROM {{concrete_parsed}} p

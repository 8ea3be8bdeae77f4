-- The feed's rows with a time and a finite amount that is not negative.
SELECT *, ts::DATE AS date
FROM meter_readings
WHERE ts IS NOT NULL AND kwh >= 0 AND isfinite(kwh)

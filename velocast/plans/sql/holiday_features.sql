-- Calendar entries with a constant holiday flag.
SELECT date, holiday, 1::INTEGER AS is_holiday FROM holidays

-- uses: intensity_pairs
select
    country_code, month,
    actual as actual_carbon_intensity_gco2_per_kwh,
    predicted as predicted_carbon_intensity_gco2_per_kwh,
    actual - predicted as forecast_error_gco2_per_kwh,
    abs(actual - predicted) as absolute_error_gco2_per_kwh,
    (actual - predicted) ** 2 as squared_error,
    if(year(month) < 2023, 'Training history', if(year(month) < 2025, 'Validation', 'Final test'))
        as evaluation_split,
    'Previous-month persistence' as forecast_method
from intensity_pairs
where predicted is not null

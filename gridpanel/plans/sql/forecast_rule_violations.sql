-- uses: fct_carbon_intensity_forecast
select forecast.*, predicted as expected_prediction
from fct_carbon_intensity_forecast forecast
join intensity_pairs using (country_code, month)
where coalesce(abs(predicted_carbon_intensity_gco2_per_kwh - predicted) > 1e-6, true)

-- uses: fct_carbon_intensity_forecast
select
    country_code, year(month)::int as calendar_year, evaluation_split, count(*) as observations,
    avg(actual_carbon_intensity_gco2_per_kwh) as average_actual,
    avg(predicted_carbon_intensity_gco2_per_kwh) as average_predicted,
    avg(forecast_error_gco2_per_kwh) as bias,
    avg(absolute_error_gco2_per_kwh) as mae,
    sqrt(avg(squared_error)) as rmse
from fct_carbon_intensity_forecast
group by cube (country_code, calendar_year, evaluation_split)
having count(*) > 0

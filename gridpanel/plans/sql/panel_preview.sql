-- uses: analysis_panel
select country_code, (row_number() over series)::int as position, country_name, month,
    lag(carbon_intensity_gco2_per_kwh) over series as carbon_intensity_lag_1,
    carbon_intensity_gco2_per_kwh
from analysis_panel
window series as (partition by country_code order by month)
qualify position <= 6

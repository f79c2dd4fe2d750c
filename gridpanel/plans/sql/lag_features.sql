-- uses: analysis_panel
select
    country_name, country_code, month, carbon_intensity_gco2_per_kwh,
    lag(y) over series as carbon_intensity_lag_1,
    lag(y, 12) over series as carbon_intensity_lag_12,
    (lag(y, 3) over series + lag(y, 2) over series + lag(y) over series) / 3
        as carbon_intensity_rolling_3,
    lag(renewable_share_pct) over series as renewable_share_lag_1,
    lag(nuclear_share_pct) over series as nuclear_share_lag_1,
    lag(demand_twh) over series as demand_lag_1,
    lag(net_import_dependence_pct) over series as import_dependence_lag_1,
    sin(pi() * calendar_month / 6) as target_month_sin,
    cos(pi() * calendar_month / 6) as target_month_cos
from (select *, carbon_intensity_gco2_per_kwh as y from analysis_panel)
window series as (partition by country_code order by month)

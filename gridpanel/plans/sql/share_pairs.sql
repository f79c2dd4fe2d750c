-- uses: analysis_panel
select country_code, share, if(y is null, null, x) as x, if(x is null, null, y) as y
from (
    select country_code, unnest(['renewable', 'fossil']) as share,
        round(unnest([renewable_share_pct, fossil_share_pct]), 9) as x,
        carbon_intensity_gco2_per_kwh as y
    from analysis_panel
    where in_comparable_period
)

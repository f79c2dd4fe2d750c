-- uses: fact_rule_violations
select *, case
    when country_code is null or month is null then 'null_key'
    when country_code not in (from expected_countries) then 'unexpected_country'
    when count(*) over (partition by country_code, month) > 1 then 'repeated_key'
    when country_name is null
        or renewable_share_pct + fossil_share_pct + nuclear_share_pct + net_import_dependence_pct
            + supply_demand_gap_twh + carbon_intensity_gco2_per_kwh is null then 'null_value'
    when exists (
        from fact_rule_violations broken
        where broken.country_code = fact.country_code and broken.month = fact.month
    ) then 'business_rule'
    else 'accepted'
end as verdict
from fct_country_monthly_energy fact

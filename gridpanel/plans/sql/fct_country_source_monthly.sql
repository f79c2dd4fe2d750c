-- uses: staged_records
with sums as (
    select
        country_code, month, energy_source,
        sum(reading) filter (dataset = 'generation') as generation_twh,
        sum(reading) filter (dataset = 'emissions') as emissions_mtco2
    from staged_records
    where dataset in ('generation', 'emissions')
        and country_code is not null and month is not null and energy_source <> 'Net imports'
    group by all
)
select
    country_code, month, energy_source,
    case
        when energy_source in ('Bioenergy', 'Hydro', 'Other renewables', 'Solar', 'Wind') then 'Renewable'
        when energy_source in ('Coal', 'Gas', 'Other fossil') then 'Fossil'
        when energy_source = 'Nuclear' then 'Nuclear'
        else 'Other'
    end as source_group,
    generation_twh, emissions_mtco2,
    if(abs(sum(generation_twh) over w) > 1e-9, 100 * generation_twh / sum(generation_twh) over w, null)
        as generation_share_pct,
    if(abs(generation_twh) > 1e-9, 1000 * emissions_mtco2 / generation_twh, null)
        as emission_factor_gco2_per_kwh
from sums
window w as (partition by country_code, month)

-- uses: raw_records, staged_records, source_group_totals
with measures (dataset, series, measure) as (
    values
        ('generation', 'Renewables', 'renewable_generation_twh'),
        ('generation', 'Fossil', 'fossil_generation_twh'),
        ('generation', 'Total', 'domestic_generation_twh'),
        ('emissions', 'Renewables', 'renewable_emissions_mtco2'),
        ('emissions', 'Fossil', 'fossil_emissions_mtco2'),
        ('emissions', 'Total', 'total_emissions_mtco2')
),
reports as (
    select
        upper(regexp_replace(entity_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) as country_code,
        try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d$') as date) as month,
        measure,
        reading as reported
    from raw_records r join measures m
        on m.dataset = r.dataset and m.series = regexp_replace(r.series, '^\p{Zs}+|\p{Zs}+$', '', 'g')
    where not is_aggregate_entity and is_aggregate_series
    union
    select country_code, month, 'carbon_intensity_gco2_per_kwh', reading
    from staged_records
    where dataset = 'carbon_intensity'
),
sums as (
    select
        country_code, month,
        sum(renewable) filter (dataset = 'generation') as renewable_generation_twh,
        sum(fossil) filter (dataset = 'generation') as fossil_generation_twh,
        sum(domestic) filter (dataset = 'generation') as domestic_generation_twh,
        sum(renewable) filter (dataset = 'emissions') as renewable_emissions_mtco2,
        sum(fossil) filter (dataset = 'emissions') as fossil_emissions_mtco2,
        sum(total) filter (dataset = 'emissions') as total_emissions_mtco2
    from source_group_totals
    group by all
),
derived_values as (
    from (
        select *, if(
            abs(domestic_generation_twh) > 1e-9, 1000 * total_emissions_mtco2 / domestic_generation_twh, null
        ) as carbon_intensity_gco2_per_kwh
        from sums
    ) unpivot (derived for measure in (columns(* exclude (country_code, month))))
)
select country_code, month, measure, reported, derived, derived - reported as difference
from reports left join derived_values using (country_code, month, measure)
where country_code is not null and month is not null and reported is not null

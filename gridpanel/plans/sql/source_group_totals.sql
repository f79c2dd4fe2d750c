-- uses: staged_records
select
    dataset, country_name, country_code, month,
    sum(if(energy_source in ('Bioenergy', 'Hydro', 'Other renewables', 'Solar', 'Wind'), reading, 0))
        as renewable,
    sum(if(energy_source in ('Coal', 'Gas', 'Other fossil'), reading, 0)) as fossil,
    sum(if(energy_source = 'Nuclear', reading, 0)) as nuclear,
    sum(if(energy_source = 'Net imports', reading, 0)) as trade,
    sum(if(energy_source <> 'Net imports', reading, 0)) as domestic,
    sum(reading) as total,
    count(*) as record_count
from staged_records
where dataset in ('generation', 'emissions')
group by all

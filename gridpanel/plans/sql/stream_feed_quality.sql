-- uses: staged_revisions
select
    dataset,
    make_timestamp(epoch_us(published_at))::date as published_day,
    count(*) as revisions,
    count(*) filter (is_withdrawn) as withdrawals,
    count(*) filter (not is_withdrawn and reading is null) as null_readings,
    count(*) filter (country_code is null or month is null) as bad_keys,
    count(country_code) filter (country_code not in (from expected_countries)) as unexpected_codes,
    count(*) filter (epoch_us(received_at) - epoch_us(published_at) > 86400e6) as late_arrivals,
    min(reading) filter (not is_withdrawn) as min_reading,
    max(reading) filter (not is_withdrawn) as max_reading
from staged_revisions
group by dataset, published_day

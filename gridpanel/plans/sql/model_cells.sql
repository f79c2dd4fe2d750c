-- uses: model_rows
select model, country_code, month, energy_source, cell.key as column_name, cell.value as content
from (
    select
        model,
        cells ->> 'country_code' as country_code,
        coalesce(cells ->> 'month', cells ->> 'month_start')::date as month,
        cells ->> 'energy_source' as energy_source,
        unnest(map_entries(cells::map(varchar, varchar))) as cell
    from model_rows
)

-- uses: model_cells
select model, column_name, content as rejected_value, count(*) as row_count
from model_cells
where content is not null and case column_name
    when 'country_code' then model not like '%forecast' and content not in (from expected_countries)
    when 'calendar_month_number' then content::int not between 1 and 12
    when 'calendar_quarter' then content not similar to 'Q[1-4]'
    when 'evaluation_split' then content not in ('Training history', 'Validation', 'Final test')
    when 'forecast_method' then content <> 'Previous-month persistence'
end
group by all

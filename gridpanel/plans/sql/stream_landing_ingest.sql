-- uses: response_records
select * exclude (age) from response_records where age = 1

-- uses: response_records
select * exclude (age, file_name) from response_records where age = 1

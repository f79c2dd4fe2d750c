-- uses: land_extracts
select dataset, file_name, response_id, sha256, 'intact' as state from land_extracts

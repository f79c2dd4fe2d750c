-- uses: stream_generation_rollup
select * exclude (record_count) from stream_generation_rollup

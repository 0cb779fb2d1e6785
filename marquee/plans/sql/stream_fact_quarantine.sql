-- Rows per validation status of the movie performance fact.
select case when movie_key not in (select movie_key from dim_movie) then 'orphan_movie'
            when market_key not in (select market_key from dim_market) then 'orphan_market'
            when time_key not in (select time_key from dim_time) then 'orphan_time'
            when box_office_rev is null or tickets_sold is null then 'null_measure'
            else 'valid' end as status,
       count(*)::bigint as rows
from fact_movie_performance
group by 1

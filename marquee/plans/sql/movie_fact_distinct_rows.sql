-- The movie performance fact with exact repeats collapsed and a copy count.
select movie_key, time_key, market_key, box_office_rev, tickets_sold, loaded_at, count(*)::bigint as copies
from fact_movie_performance
group by all

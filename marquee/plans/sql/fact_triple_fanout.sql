-- (movie, day, market) keys carried by several fact rows and the sums a self-join on them would give.
select movie_key, time_key, market_key, count(*)::bigint as row_count,
       sum(box_office_rev)::decimal(38,2) as revenue, (sum(box_office_rev) * count(*))::decimal(38,2) as inflated_revenue,
       sum(tickets_sold)::bigint as tickets, (sum(tickets_sold) * count(*))::bigint as inflated_tickets
from fact_movie_performance
group by all
having count(*) > 1

-- Top five movies by revenue per market and year, formatted, first 100 rows.
with grouped as (
    select t.year as release_year, k.market_name,
           array_to_string(list_transform(
               regexp_extract_all(lower(trim(m.movie_title, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as movie_title,
           coalesce(nullif(trim(m.content_rating, ' '), ''), 'Unrated') as content_rating,
           sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join dim_movie m on f.movie_key = m.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    group by all
    having sum(f.box_office_rev) > 0 and sum(f.tickets_sold) > 0
), ranked as (
    select *, dense_rank() over (partition by release_year, market_name order by revenue desc nulls first)
              as revenue_rank_in_market_year
    from grouped
)
select release_year, market_name, movie_title, content_rating,
       '$' || format('{:,}', round(revenue)::hugeint) as total_box_office_revenue,
       format('{:,}', tickets::hugeint) as total_tickets_sold,
       '$' || format('{:,.2f}', ((revenue * 100)::hugeint * 2 + tickets) // (2 * tickets) / 100.0)
           as estimated_avg_ticket_price,
       revenue_rank_in_market_year::int as revenue_rank_in_market_year
from ranked
where revenue_rank_in_market_year <= 5
order by release_year desc, market_name, revenue_rank_in_market_year, movie_title, content_rating
limit 100

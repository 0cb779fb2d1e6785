-- Yearly box office of musical, play, comedy or drama titles per market, growth, top ten growers per year.
-- No stemmer here: each term is its list of surface forms that occur in the movie texts.
with docs as (
    select movie_key, movie_title,
           regexp_extract_all(lower(concat_ws(' ', coalesce(movie_title, ''), coalesce(synopsis_text, ''),
                                              coalesce(content_type, ''), coalesce(content_rating, ''))),
                              '[\p{L}\p{N}]+') as w
    from dim_movie
), scored as (
    select *,
           least(256, len(list_filter(w, lambda x: x in ('music', 'musical', 'musicals'))))
           + least(256, len(list_filter(w, lambda x: x in ('play', 'played', 'playful', 'playing', 'plays'))))
           + least(256, len(list_filter(w, lambda x: x in ('comedies', 'comedy'))))
           + least(256, len(list_filter(w, lambda x: x in ('drama', 'dramas')))) as hits
    from docs
), g as (
    select k.market_name, t.year,
           count(distinct array_to_string(list_transform(
               regexp_extract_all(lower(trim(s.movie_title, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '')) as matched,
           sum(s.hits) as hit_sum, count(*) as n,
           sum(f.box_office_rev) as revenue, sum(f.tickets_sold) as tickets
    from fact_movie_performance f
    join scored s on f.movie_key = s.movie_key
    join dim_market k on f.market_key = k.market_key
    join dim_time t on f.time_key = t.time_key
    where s.hits > 0
    group by all
    having sum(f.box_office_rev) > 0 and sum(f.tickets_sold) > 0
), p as (
    select *, lag(revenue) over w as prior_revenue, lag(tickets) over w as prior_tickets
    from g window w as (partition by market_name order by year)
), r as (
    select *, dense_rank() over (partition by year
                                 order by (revenue - prior_revenue)::double / nullif(prior_revenue, 0)::double
                                 desc nulls last) as rk
    from p where prior_revenue is not null
)
select market_name, year, matched::bigint as matched_production_count,
       ((hit_sum::hugeint * 2000 + n) // (2 * n))::double / 10000 as avg_semantic_relevance_score,
       '$' || format('{:,}', round(revenue)::hugeint) as thematic_revenue,
       '$' || format('{:,}', round(prior_revenue)::hugeint) as prior_year_thematic_revenue,
       case when prior_revenue = 0 then null else
         sign(revenue - prior_revenue)::hugeint * sign(prior_revenue)::hugeint
         * ((abs(((revenue - prior_revenue) * 100)::hugeint) * 20000 + abs((prior_revenue * 100)::hugeint))
            // (2 * abs((prior_revenue * 100)::hugeint))) end::double / 100 as thematic_revenue_growth_pct,
       format('{:,}', tickets::hugeint) as thematic_tickets,
       case when prior_tickets = 0 then null else
         sign(tickets - prior_tickets)::hugeint * sign(prior_tickets)::hugeint
         * ((abs((tickets - prior_tickets)::hugeint) * 20000 + abs(prior_tickets::hugeint))
            // (2 * abs(prior_tickets::hugeint))) end::double / 100 as thematic_ticket_growth_pct,
       rk::int as thematic_growth_rank
from r where rk <= 10

-- Market names that meet a cleaned theater city exactly or only ignoring case and padding.
with cities as (
    select array_to_string(list_transform(
               regexp_extract_all(lower(trim(location_city, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: upper(p[1]) || p[2:]), '') as city
    from dim_theater where location_city is not null
)
select m.market_key, m.market_name,
       exists (select 1 from cities c where c.city = m.market_name) as exact_match,
       exists (select 1 from cities c where lower(c.city) = lower(trim(m.market_name, ' '))) as loose_match,
       (select count(*) from cities c where lower(c.city) = lower(trim(m.market_name, ' ')))::bigint as city_theaters
from dim_market m

-- Cleaned titles shared by several movies, with spellings and release years among them.
select array_to_string(list_transform(
           regexp_extract_all(lower(trim(movie_title, ' ')), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
           lambda p: upper(p[1]) || p[2:]), '') as title,
       count(*)::bigint as movies, count(distinct movie_title)::bigint as spellings,
       count(distinct year)::bigint as release_years
from dim_movie
group by 1
having count(*) >= 2

-- A time is readable if writing it out again gives the same text, whatever the weekday.
SELECT *, CASE
    WHEN regexp_matches(posted, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
        AND year(parsed) > 0
        AND strftime(parsed, '%b %d %H:%M:%S UTC %Y') = posted[5:]
    THEN parsed
END AS posted_at
FROM (SELECT *, try_strptime(posted[5:], '%b %d %H:%M:%S UTC %Y') AS parsed FROM $input)

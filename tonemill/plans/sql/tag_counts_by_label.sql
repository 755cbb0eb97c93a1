WITH examples AS (FROM {{posts | steps/post_texts | steps/usable}}),
cells AS (
    SELECT tag, unnest([0, 1]) AS label
    FROM unnest([
        '<url>', '<user>', '<number>', '<heart>', '<smile>', '<lolface>', '<sadface>', '<neutralface>', '<hashtag>',
        '<allcaps>', '<elong>'
    ]) AS tags(tag)
)
SELECT
    tag,
    label,
    count(line_no) AS occurrences,
    count(DISTINCT line_no) AS n_posts,
    coalesce(count(DISTINCT line_no) / any_value(n_labelled), 0) AS share
FROM cells
LEFT JOIN (SELECT label, count(*) AS n_labelled FROM examples GROUP BY ALL) USING (label)
LEFT JOIN (SELECT token AS tag, label, line_no FROM {{examples | steps/tokens}}) USING (tag, label)
GROUP BY ALL

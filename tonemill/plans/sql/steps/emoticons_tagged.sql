SELECT * REPLACE (
    text.replace('<3', ' <heart> ')
        .regexp_replace('[8:=;][''`-]?[Dd)]', ' <smile> ', 'g')
        .regexp_replace('[(d][''`-]?[8:=;]', ' <smile> ', 'g')
        .regexp_replace('[8:=;][''`-]?p', ' <lolface> ', 'g')
        .regexp_replace('[8:=;][''`-]?\(', ' <sadface> ', 'g')
        .regexp_replace('\)[''`-]?[8:=;]', ' <sadface> ', 'g')
        .regexp_replace('[8:=;][''`-]?[/|l*]', ' <neutralface> ', 'g') AS text
)
FROM $input

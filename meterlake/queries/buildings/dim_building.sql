SELECT building_id, site_id, primaryspaceusage, sub_primaryspaceusage, sqm, sqft, lat, lng,
    timezone, industry,
    TRY_CAST(round_even(TRY_CAST(regexp_extract(
        COLUMNS('^(yearbuilt|numberoffloors)$'), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
    ) AS DOUBLE), 0) AS INTEGER),
    MAP {'yes': true, 'no': false}[
        lower(trim(COLUMNS('^(electricity|gas|hotwater|chilledwater|steam|solar)$'), ' '))
    ] AS "has_\1"
FROM building_metadata

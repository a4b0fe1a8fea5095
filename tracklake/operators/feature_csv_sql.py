"""The work on the fallback CSV files in DuckDB SQL. The tests compare the queries with these."""

from tracklake.operators.features_sql import FEATURE_LIST
from tracklake.operators.responses_sql import LOOKUPS
from tracklake.schemas import DOUBLE, FEATURE_TYPES, FEATURES, UNIT_FEATURES


def normalise_sql(text: str) -> str:
    """The expression for a text's normal form."""
    return f"nullif(trim(regexp_replace(lower(nfc_normalize({text})), ' +', ' ', 'g'), ' '), '')"


def _parse_number_sql(name: str) -> str:
    data_type = FEATURE_TYPES[name]
    pattern = (
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if data_type == DOUBLE
        else "[+-]?[0-9]+"
    )
    value = f"TRY_CAST({name}_cell AS {data_type.simpleString()})"
    return f"CASE WHEN regexp_full_match({name}_cell, ' *{pattern} *') AND isfinite({value}) THEN {value} END AS {name}"


def _cell(name: str) -> str:
    return f"CASE WHEN well_formed THEN nullif(cells[list_position(names, '{name}')], '') END"


CSV_LINES = f"""
split_lines AS (
    SELECT file_name, line_no, len(regexp_extract_all(line, '"')) % 2 = 0 AS closed,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM feature_csv_lines
),
bound_lines AS (
    SELECT file_name, line_no, coalesce(closed AND len(cells) = len(names), false) AS well_formed,
           {", ".join(f"{_cell(name)} AS {name}" for name in ("track_id", "track_name", "artists"))},
           {", ".join(f"{_cell(name)} AS {name}_cell" for name in FEATURES)}
    FROM split_lines
    LEFT JOIN (SELECT file_name, cells AS names FROM split_lines WHERE line_no = 1) USING (file_name)
    WHERE line_no > 1
),
csv_lines AS (
    SELECT file_name, line_no, track_id, track_name, artists, {", ".join(map(_parse_number_sql, FEATURES))},
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN {" OR ".join(f"{name}_cell IS NOT NULL AND {name} IS NULL" for name in FEATURES)}
                THEN 'not_a_number' END AS fault
    FROM bound_lines
),
accepted_lines AS (SELECT * FROM csv_lines WHERE fault IS NULL)"""

CSV_VALIDATION_REPORT = f"""
WITH {CSV_LINES},
checked AS (
    SELECT *, coalesce(fault, CASE WHEN track_id IS NULL THEN 'missing_id'
        WHEN {" OR ".join(f"{name} NOT BETWEEN 0 AND 1" for name in UNIT_FEATURES)} THEN 'out_of_range' END) AS own
    FROM csv_lines
)
SELECT file_name, line_no, coalesce(own, 'repeated_id') AS problem, track_id FROM checked
QUALIFY own IS NOT NULL OR row_number() OVER (PARTITION BY track_id, own ORDER BY file_name, line_no) > 1
"""

CSV_NAME_MATCH = f"""
WITH {CSV_LINES},
matches AS (
    SELECT DISTINCT t.track_id, file_name, line_no, l.track_id AS csv_track_id
    FROM (
        SELECT DISTINCT track_id, track_name, artists_name FROM top_tracks ANTI JOIN accepted_lines USING (track_id)
    ) t
    JOIN accepted_lines l ON {normalise_sql("t.track_name")} = {normalise_sql("l.track_name")}
     AND {normalise_sql("artists_name")} = {normalise_sql("replace(artists, ';', ', ')")}
    WHERE t.track_id IS NOT NULL
)
SELECT track_id, count(*) OVER (PARTITION BY track_id) AS candidates, file_name, line_no, csv_track_id FROM matches
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_name, line_no) = 1
"""

CSV_FEATURE_DISAGREEMENT = f"""
WITH {CSV_LINES},
gaps AS (
    SELECT unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(f"abs(l.{name}::DOUBLE - f.{name})" for name in FEATURES)}]) AS gap
    FROM accepted_lines l JOIN audio_features f USING (track_id)
)
SELECT feature, count(gap) AS compared, count(*) FILTER (gap > 1e-9) AS differing,
       avg(gap) FILTER (gap > 1e-9) AS mean_abs_diff, max(gap) FILTER (gap > 1e-9) AS max_abs_diff
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN (FROM gaps WHERE isfinite(gap)) USING (feature)
GROUP BY feature
"""

FEATURES_WITH_CSV_FALLBACK = f"""
WITH {CSV_LINES}, {LOOKUPS},
from_api AS (
    SELECT track_id, 'api' AS source, {FEATURE_LIST} FROM lookups WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY recency) = 1
),
from_csv AS (
    SELECT track_id, 'csv' AS source, {FEATURE_LIST} FROM accepted_lines ANTI JOIN from_api USING (track_id)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT track_id, coalesce(source, 'none') AS source, {FEATURE_LIST}
FROM (SELECT DISTINCT track_id FROM top_tracks WHERE track_id IS NOT NULL)
LEFT JOIN (FROM from_api UNION ALL FROM from_csv) USING (track_id)
"""

"""Common table expressions (CTEs) shared by the DuckDB SQL equivalents of the queries.

They implement the definitions as directly as possible, regardless of performance, so that they share no
optimizations with the Spark code. Each constant includes the CTEs that it depends on.
"""

from shirepulse.schema import BUSINESS_COLUMNS
from shirepulse.sources.catalog import Catalog

BUSINESS_SELECT_LIST = ", ".join(BUSINESS_COLUMNS)
KEY_COLUMNS = "locationid, year, measureid, datavaluetypeid"
KEY_NOT_NULL = "locationid IS NOT NULL AND year IS NOT NULL AND measureid IS NOT NULL AND datavaluetypeid IS NOT NULL"
RECORD_FIELDS = ", ".join(f"record ->> '{name}' AS {name}" for name in BUSINESS_COLUMNS)


def cast_year(expr: str) -> str:
    """Return SQL that casts an integer string to INT."""
    return rf"try_cast(regexp_extract({expr}, '^\s*([+-]?\d+)\s*$', 1) AS INT)"


def cast_double(expr: str) -> str:
    """Return SQL that casts a decimal, scientific notation or NaN string to DOUBLE."""
    return rf"try_cast(regexp_extract({expr}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$', 1) AS DOUBLE)"


def cast_count(expr: str) -> str:
    """Return SQL that rounds a numeric string and casts it to INT."""
    return f"try_cast(round({cast_double(expr)}) AS INT)"


def build_staging_cte(source: str, name: str = "staged") -> str:
    """Build a CTE that casts a raw relation's numeric columns, keeps the others and drops national rows."""
    return f"""{name} AS (
        SELECT * REPLACE (
            {cast_year("year")} AS year,
            {cast_double("data_value")} AS data_value,
            {cast_double("low_confidence_limit")} AS low_confidence_limit,
            {cast_double("high_confidence_limit")} AS high_confidence_limit,
            {cast_count("totalpopulation")} AS totalpopulation,
            {cast_count("totalpop18plus")} AS totalpop18plus)
        FROM {source} WHERE stateabbr <> 'US')"""


_MART_PIVOT_COLUMNS = ", ".join(
    f"max(data_value) FILTER (measureid = '{item.measureid}') AS {item.mart_column}"
    for item in Catalog.standard()
)


def build_layer_ctes(source: str) -> str:
    """Build the ``staged``, ``spellings``, ``long_rows`` and ``mart`` CTEs for a raw relation."""
    return f"""{build_staging_cte(source)},
    spellings AS (
        SELECT locationid, locationname, stateabbr, statedesc, max(COLUMNS('^totalpop')) FROM staged GROUP BY ALL),
    long_rows AS (
        SELECT year, spellings.*, category, categoryid, measure, measureid, short_question_text, data_value,
               low_confidence_limit, high_confidence_limit, data_value_footnote_symbol, data_value_footnote
        FROM staged JOIN spellings USING (locationid) WHERE datavaluetypeid = 'AgeAdjPrv'),
    mart AS (
        SELECT year, locationid, locationname, stateabbr, statedesc, totalpopulation, totalpop18plus, {_MART_PIVOT_COLUMNS}
        FROM long_rows GROUP BY ALL)"""


LAYER_CTES = build_layer_ctes("raw_estimates")

_NOT_NULL_CHECKS = " UNION ALL ".join(
    f"SELECT '{layer}', 'not_null', '{column}', count(*) FROM {relation} WHERE {column} IS NULL"
    for layer, relation, columns in [
        (
            "staging",
            "staged",
            ["locationid", "year", "measureid", "datavaluetypeid", "category"],
        ),
        ("mart", "mart", ["locationid", "year", "locationname", "stateabbr"]),
    ]
    for column in columns
)

# Must come after the layer CTEs, which can be built from any raw relation.
CHECKS_CTE = f"""checks (layer, check_name, column_name, violations) AS (
    {_NOT_NULL_CHECKS}
    UNION ALL SELECT 'staging', 'accepted_values', 'datavaluetypeid', count(*)
        FROM staged WHERE datavaluetypeid NOT IN ('AgeAdjPrv', 'CrdPrv')
    UNION ALL SELECT 'staging', 'accepted_values', 'category', count(*)
        FROM staged WHERE category NOT IN (SELECT category FROM measure_catalog)
    UNION ALL SELECT 'staging', 'value_range', 'data_value', count(*)
        FROM staged WHERE data_value NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'staging', 'unique', 'natural_key', count(*)
        FROM (SELECT 1 FROM staged GROUP BY {KEY_COLUMNS} HAVING count(*) > 1))"""

CLEAN_CTES = f"""{build_staging_cte("raw_estimates")},
    counties AS (
        SELECT locationid, min(stateabbr) AS stateabbr, max(totalpop18plus) AS adults
        FROM staged WHERE locationid IS NOT NULL GROUP BY ALL),
    top_rows AS (
        SELECT * EXCLUDE (stateabbr) FROM staged SEMI JOIN measure_catalog USING (measureid)
        WHERE datavaluetypeid = 'AgeAdjPrv' AND year IS NOT NULL AND data_value BETWEEN 0 AND 100
        QUALIFY data_value = max(data_value) OVER (PARTITION BY locationid, year, measureid)),
    clean AS (
        SELECT locationid, year, measureid, stateabbr, adults, data_value,
               min(low_confidence_limit) FILTER (NOT isnan(low_confidence_limit)) AS low_limit,
               max(high_confidence_limit) FILTER (NOT isnan(high_confidence_limit)) AS high_limit
        FROM top_rows JOIN counties USING (locationid) GROUP BY ALL)"""

SCORED_CTES = f"""{CLEAN_CTES},
    scored AS (
        SELECT *, if(min(data_value) OVER slice = max(data_value) OVER slice, 0,
                     (data_value - avg(data_value) OVER slice) / stddev_pop(data_value) OVER slice) AS score
        FROM clean WINDOW slice AS (PARTITION BY year, measureid))"""

LANDING_CTES = """manifest_json AS (SELECT *, try_cast(body AS JSON) AS doc FROM snapshot_manifests),
    committed AS (
        SELECT dataset_id, stamp, body, arrived_at,
               (doc ->> 'total_records')::BIGINT AS total_records, doc ->> '$.pages[*]' AS pages
        FROM manifest_json
        WHERE json_type(doc, '$.total_records') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.pages') = 'ARRAY'
          AND list_has_all(['VARCHAR'], json_type(doc, '$.pages[*]'))),
    latest AS (SELECT * FROM committed QUALIFY stamp = max(stamp) OVER (PARTITION BY dataset_id)),
    loadable AS (SELECT * FROM latest SEMI JOIN dataset_registry USING (dataset_id)),
    listed AS (SELECT DISTINCT dataset_id, stamp, unnest(pages) AS file_name FROM committed),
    folders AS (SELECT dataset_id, stamp FROM snapshot_manifests UNION SELECT dataset_id, stamp FROM snapshot_pages),
    page_json AS (
        SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN try_cast(body AS JSON) END AS doc
        FROM snapshot_pages),
    page_facts AS (
        SELECT *, CASE WHEN list_has_all(['OBJECT'], json_type(doc, '$[*]'))
                       THEN json_array_length(doc)::BIGINT END AS records
        FROM page_json),
    elements AS (
        SELECT dataset_id, stamp, file_name, unnest(doc -> '$[*]') AS record,
               unnest(range(json_array_length(doc)::BIGINT)) AS element_pos
        FROM page_json),
    tallies AS (
        SELECT dataset_id, stamp, count(*) AS listed_pages, count(*) - count(body) AS missing_pages,
               count(body) - count(records) AS bad_pages, sum(records)::BIGINT AS found_records
        FROM listed LEFT JOIN page_facts USING (dataset_id, stamp, file_name) GROUP BY ALL),
    strays AS (
        SELECT dataset_id, stamp, count(*) AS unlisted_pages
        FROM snapshot_pages ANTI JOIN listed USING (dataset_id, stamp, file_name) GROUP BY ALL),
    verified AS (
        SELECT dataset_id, stamp, coalesce(listed_pages, 0) AS listed_pages,
               coalesce(missing_pages, 0) AS missing_pages, coalesce(bad_pages, 0) AS bad_pages,
               coalesce(unlisted_pages, 0) AS unlisted_pages, total_records,
               coalesce(found_records, 0) AS found_records
        FROM committed LEFT JOIN tallies USING (dataset_id, stamp) LEFT JOIN strays USING (dataset_id, stamp)),
    sound AS (
        SELECT dataset_id, stamp, total_records FROM verified
        WHERE missing_pages = 0 AND bad_pages = 0 AND found_records = total_records),
    sound_elements AS (
        SELECT * FROM elements SEMI JOIN listed USING (dataset_id, stamp, file_name)
        SEMI JOIN sound USING (dataset_id, stamp))"""

SNAPSHOT_VALUE_CTES = f"""{LANDING_CTES},
    {build_staging_cte(f"(SELECT dataset_id, stamp, {RECORD_FIELDS} FROM sound_elements)", "staged_records")},
    snapshot_values AS (
        SELECT dataset_id, stamp, {KEY_COLUMNS}, max(data_value) AS data_value
        FROM staged_records WHERE {KEY_NOT_NULL} GROUP BY ALL)"""

BOUNDARY_CTES = """geometries AS (SELECT feature_id, try_cast(geometry_json AS JSON) AS doc FROM county_boundaries),
    shapes AS (
        SELECT feature_id, CASE doc ->> 'type'
            WHEN 'MultiPolygon' THEN try_cast(doc -> 'coordinates' AS DOUBLE[][][][])
            WHEN 'Polygon' THEN try_cast(json('[' || (doc -> 'coordinates') || ']') AS DOUBLE[][][][])
            END AS polygons
        FROM geometries WHERE feature_id IS NOT NULL),
    rings AS (SELECT feature_id, unnest(flatten(polygons)) AS ring FROM shapes),
    steps AS (SELECT feature_id, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings),
    segments AS (
        SELECT DISTINCT feature_id, least(p[:2], q[:2]) AS low, greatest(p[:2], q[:2]) AS high
        FROM steps WHERE p[:2] <> q[:2]),
    adjacency AS (
        SELECT a.feature_id AS id_a, b.feature_id AS id_b, count(*) AS shared_segments,
               sum(list_distance(low, high)) AS border_length
        FROM segments a JOIN segments b USING (low, high) WHERE a.feature_id < b.feature_id GROUP BY ALL),
    neighbors AS (SELECT id_a AS id, id_b AS neighbor FROM adjacency UNION ALL SELECT id_b, id_a FROM adjacency)"""

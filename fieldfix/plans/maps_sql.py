"""DuckDB SQL equivalents of the map queries that have an exact expected result."""

from fieldfix.plans.trials_sql import PIPELINE_CTES, geometry_hex_sql


def _format_decimal_sql(value: str) -> str:
    text = f"abs({value})::VARCHAR"
    return f"""CASE WHEN {text} LIKE '%e-%'
        THEN if({value} < 0, '-0.', '0.') || repeat('0', split_part({text}, 'e-', 2)::INT - 1)
             || replace(split_part({text}, 'e-', 1), '.', '')
        ELSE {value}::VARCHAR END"""


MARKERS = f"""{PIPELINE_CTES}
SELECT DISTINCT longitud, latitud, {geometry_hex_sql("longitud", "latitud")} AS geometry_hex,
       'Location: (' || {_format_decimal_sql("latitud")} || ', ' || {_format_decimal_sql("longitud")} || ')<br>' AS popup
FROM cleaned"""

TILE_COUNTS = """
WITH zoomed AS MATERIALIZED (
    SELECT longitud, latitud, radians(latitud) AS p, unnest(range(13))::INT AS zoom
    FROM ensayo_historico WHERE abs(longitud) <= 180 AND abs(latitud) <= 85
)
SELECT zoom, least(floor(2 ** zoom * (longitud + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
       floor(2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2)::INT AS tile_y,
       count(*) AS trials, count(DISTINCT (longitud, latitud)) AS locations
FROM zoomed GROUP BY ALL"""

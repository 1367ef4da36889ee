"""Shared SQL text for the reference queries the tests compare against.

The reference queries state, in plain SQL over the tables (registered as
views under their own names), what several jobs must return.  They are
written for an embedded SQL engine (DuckDB dialect) and are independent of
the Spark code; these fragments are the rules that several of them repeat.
"""

from __future__ import annotations

from vacupan.schemas import MEAN_COLUMNS

# Microseconds since midnight of a naive timestamp column "ts".
US_OF_DAY = "(epoch_us({ts}) % 86400000000)"

# Shift rule: A 06:00:00-14:00:00, B 14:01:00-22:00:00 (inclusive), else C.
SHIFT_CASE = (
    "CASE WHEN {us} BETWEEN 21600000000 AND 50400000000 THEN 'A' "
    "WHEN {us} BETWEEN 50460000000 AND 79200000000 THEN 'B' ELSE 'C' END")
# Gapless calendar: B starts right after 14:00:00.
GAPLESS_SHIFT_CASE = (
    "CASE WHEN {us} BETWEEN 21600000000 AND 50400000000 THEN 'A' "
    "WHEN {us} BETWEEN 50400000001 AND 79200000000 THEN 'B' ELSE 'C' END")

# Time of day text: HH:MM:SS plus .ffffff only when the fraction is non-zero.
HORA_TEXT = (
    "strftime({ts}, '%H:%M:%S') || CASE WHEN epoch_us({ts}) % 1000000 = 0 "
    "THEN '' ELSE '.' || lpad((epoch_us({ts}) % 1000000)::VARCHAR, 6, '0') "
    "END")


def shift(ts: str, gapless: bool = False) -> str:
    rule = GAPLESS_SHIFT_CASE if gapless else SHIFT_CASE
    return rule.format(us=US_OF_DAY.format(ts=ts))


def hora(ts: str) -> str:
    return HORA_TEXT.format(ts=ts)


def mean3(col: str) -> str:
    """Mean over values neither NULL nor NaN, rounded half away from zero.

    The mean's shortest decimal text is rounded, as a decimal, to 3 places;
    magnitudes too large for a decimal have no fractional digits anyway.
    """
    v = f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
    return (f"CASE WHEN abs(avg({v})) < 1e15 THEN "
            f"round(avg({v})::VARCHAR::DECIMAL(38,18), 3)::DOUBLE "
            f"ELSE avg({v}) END")


def kpi_select(id_col: str) -> str:
    """qtd_registros, the eight rounded means and ultimo_raw_id."""
    means = ", ".join(f"{mean3(m)} AS {out}" for m, out in MEAN_COLUMNS.items())
    return (f"count(*) AS qtd_registros, {means}, "
            f"max({id_col}) AS ultimo_raw_id")


def float32_at(offset: int) -> str:
    """Big-endian float32 at a byte offset of "payload", as DOUBLE."""
    word = (f"('0x' || substr(hex(payload), {2 * offset + 1}, 8))::UBIGINT::BIGINT")
    s, e, m = (f"({word} >> 31)", f"(({word} >> 23) & 255)",
               f"({word} & 8388607)")
    return (f"CASE WHEN {e} = 255 THEN CASE WHEN {m} = 0 THEN "
            f"CASE WHEN {s} = 1 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END "
            f"ELSE 'nan'::DOUBLE END "
            f"WHEN {e} = 0 THEN (1 - 2 * {s}) * {m} * (2.0 ** -149) "
            f"ELSE (1 - 2 * {s}) * ({m} + 8388608) * (2.0 ** ({e} - 150)) END")


def int16_at(offset: int) -> str:
    word = f"('0x' || substr(hex(payload), {2 * offset + 1}, 4))::INTEGER"
    return f"(CASE WHEN {word} >= 32768 THEN {word} - 65536 ELSE {word} END)"


GOOD_FRAME = ("db_number IN (101, 102, 103, 104, 105, 201, 202, 203, 204, "
              "205) AND octet_length(payload) = 34")


def decoded_columns() -> str:
    """RAW value columns of a good frame, in RAW order."""
    offsets = {"temperatura": 0, "pressao_vacuo": 4, "brix": 8, "nivel": 12,
               "vazao_vapor": 16, "vazao_alimentacao": 20}
    parts = [f"{float32_at(o)} AS {n}" for n, o in offsets.items()]
    parts.append(f"{int16_at(24)} AS estado_batelada")
    parts.append(f"{float32_at(26)} AS pureza")
    parts.append(f"{float32_at(30)} AS condensado")
    return ("timestamp_utc, db_number, "
            "CASE WHEN db_number < 200 THEN 1 ELSE 2 END AS fluxo, "
            "db_number % 100 + CASE WHEN db_number < 200 THEN 0 ELSE 5 END "
            "AS cozedor, " + ", ".join(parts))


def curated_columns(raw: str = "r", local: bool = False) -> str:
    """CURATED columns of a RAW row, in CURATED order."""
    cooker = (f"CASE WHEN {raw}.fluxo = 2 THEN {raw}.cozedor + 5 "
              f"ELSE {raw}.cozedor END" if local else f"{raw}.cozedor")
    ts = f"{raw}.timestamp_utc"
    return (f"{raw}.id AS id, CAST({ts} AS DATE) AS data, {hora(ts)} AS hora, "
            f"{shift(ts)} AS turno, {raw}.fluxo AS fluxo, {cooker} AS cozedor, "
            f"{raw}.temperatura, {raw}.pressao_vacuo, {raw}.brix, {raw}.nivel, "
            f"{raw}.vazao_vapor, {raw}.vazao_alimentacao, "
            f"{raw}.estado_batelada, {raw}.pureza, {raw}.condensado, "
            f"{raw}.id AS id_raw")


# Landed lines: *.csv paths, one trailing CR cut, safe name per path.
LANDED_LINES = r"""
landed AS (
  SELECT DISTINCT path, line_no,
         regexp_replace(line, '\r$', '') AS line,
         regexp_replace(regexp_extract(path, '[^/]*$', 0),
                        '[^a-zA-Z0-9_.-]', '_', 'g') AS source_file
  FROM bronze_lines WHERE path LIKE '%.csv'
),
headers AS (
  SELECT source_file, path,
         string_split(line, ';') AS raw_names,
         list_transform(string_split(line, ';'),
           lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS cols
  FROM landed WHERE line_no = 1
),
fields AS (
  SELECT l.source_file, l.line_no, h.cols,
         string_split(l.line, ';') AS vals
  FROM landed l JOIN headers h USING (source_file)
  WHERE l.line_no > 1
)"""


def field(name: str) -> str:
    """Text of the field under normalised header ``name``; '' as NULL."""
    return (f"nullif(vals[list_position(cols, '{name}')], '')")


def silver_select() -> str:
    """SILVER columns from the ``fields`` CTE, rows with a cooker only."""
    date_text = (f"CASE WHEN list_contains(cols, 'data_ref') THEN "
                 f"{field('data_ref')} ELSE {field('data')} END")
    measures = ", ".join(
        f"CAST({field(m)} AS DOUBLE) AS {m}" for m in
        ["temperatura", "pressao_vacuo", "brix", "nivel", "vazao_vapor",
         "vazao_alimentacao"])
    return (
        f"SELECT {field('hora')} AS hora, {field('turno')} AS turno, "
        f"CAST(CAST({field('fluxo')} AS DOUBLE) AS INTEGER) AS fluxo, "
        f"CAST(CAST({field('cozedor')} AS DOUBLE) AS INTEGER) AS cozedor, "
        f"{measures}, "
        f"CAST(CAST({field('estado_batelada')} AS DOUBLE) AS INTEGER) "
        f"AS estado_batelada, CAST({field('pureza')} AS DOUBLE) AS pureza, "
        f"CAST({field('condensado')} AS DOUBLE) AS condensado, "
        f"CAST({field('id_raw')} AS BIGINT) AS id_raw, "
        f"CAST({date_text} AS DATE) AS data_ref, source_file, line_no "
        f"FROM fields WHERE {field('cozedor')} IS NOT NULL")


def _decode_frames_select() -> str:
    return f"SELECT {decoded_columns()} FROM plc_frames WHERE {GOOD_FRAME}"


# Decoded readings of every good frame.
DECODE_FRAMES_SELECT = _decode_frames_select()

"""DuckDB SQL fragments used to state the reference SQL of the jobs.

The reference SQL of a job is an independent statement of what it returns,
run by DuckDB over the same landed tables; the fragments below spell out the
shared text rules (stripping, label normalisation, number and date parsing,
title case) once, so each statement reads like its definition.
"""

from __future__ import annotations

from panelcast.functions.text import WHITESPACE

# The white-space set of str.strip as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def norm(x: str) -> str:
    s = strip(x)
    coded = f"CASE WHEN regexp_matches({s}, '^[0-9]') THEN regexp_replace({s}, '^[0-9]+\\s*-\\s*', '') ELSE {s} END"
    return strip(f"replace({coded}, 'Health Authority', '')")


def num(x: str) -> str:
    s = strip(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({s}, '{PLAIN_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def int_year(x: str) -> str:
    v = num(x)
    return f"(CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS INTEGER) END)"


def key_text(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END)"


def iso_year(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(year(try_strptime({s}, '%Y-%m-%d')) AS INTEGER) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(year(try_strptime({s}, '%Y-%m-%d %H:%M:%S')) AS INTEGER) END)"
    )


def title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)')"
    cased = (
        f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
        f"THEN upper(r[1]) || lower(r[2:]) ELSE r END)"
    )
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string({cased}, '') END)"


def in_scope(x: str) -> str:
    return f"({x} IN (SELECT authority_name FROM authorities WHERE in_scope))"

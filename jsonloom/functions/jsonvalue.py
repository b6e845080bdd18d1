"""Strict, schemaless JSON parsing of text lines and hit envelopes.

Spark's ``parse_json`` accepts a JSON value followed by arbitrary text, so a
line such as ``{"a":1} trailing`` would parse.  An export line only counts when
it is *exactly one* JSON text, so parsing here wraps the text as ``[[text]]``
and requires a one-element array holding a one-element array.  Any trailing
text then breaks the parse, except text that itself closes the two wrapper
brackets; that rare shape (a value followed by ``]]``) is caught by a second,
cheap streaming check that only runs on lines containing ``}`` + ``]`` + ``]``
or on non-object roots.  Everything stays inside Spark's JVM expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON insignificant white space (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"

# The parser refuses valid texts above these sizes: bytes of the whole text,
# digits of a number, characters of a member name, and nested lists or objects.
PARSER_BYTES, PARSER_DIGITS, PARSER_NAME, PARSER_DEPTH = 16 << 20, 1000, 50_000, 1000

# Outcomes of a strict parse.
BLANK = "blank"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
OBJECT = "object"
BEYOND_LIMIT = "beyond_limit"  # one JSON text, but too large for the parser

# Kinds of the hit member ``_source``.
SOURCE_KINDS = ("object", "string", "null", "missing", "other")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# A value followed by "]]" would close the [[...]] wrapper early; only such
# texts need the second check.  Java regex, evaluated only on object roots.
_EARLY_CLOSE = _sql_string(r"\}[ \t\r\n]*\][ \t\r\n]*\]")


# JSON strings and numbers, and lists or objects that hold nothing nested once
# each string is "" and each number 0.  Possessive, so that long texts need no stack.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_PLAIN = r'(?:0|""|true|false|null)'
_FLAT = rf'\[(?:{_PLAIN}(?:,{_PLAIN})*+)?+\]|\{{(?:"":{_PLAIN}(?:,"":{_PLAIN})*+)?+\}}'

# A number outside of strings, after everything that is not one.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(text: Column) -> Column:
    """A JSON text with every number as a string that spells it as written.

    Parsing a number may change its text (``1.50``, ``1e3``, 45 digits)."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def is_respelled(value: Column) -> Column:
    """Whether ``value`` is a number whose text may differ from the one that was parsed."""
    kind = F.schema_of_variant(value)
    number = kind.rlike("^(DOUBLE|FLOAT|DECIMAL|BIGINT)")  # false for most members, which ends the look there
    return F.coalesce(number & ((kind != "BIGINT") | (value.cast("string") == "0")), F.lit(False))


def respelled(*members: str, listed: str | None = None) -> Callable[[Column], Column]:
    """Condition on a document (VARIANT): a number among ``members`` may have lost its text.
    With ``listed`` the members are those of the objects in that list."""
    kind = f"struct<{', '.join(f'`{m}`: variant' for m in members)}>"
    any_of = lambda found: reduce(or_, (is_respelled(found[m]) for m in members))
    objects = lambda doc: F.try_variant_get(doc, f"$.{listed}", f"array<{kind}>") if listed else F.array(F.try_variant_get(doc, "$", kind))
    return lambda doc: F.coalesce(F.exists(objects(doc), any_of), F.lit(False))


def beyond_limit(text: str) -> str:
    """SQL condition: the column ``text``, which the parser refused, is one JSON text all the same.

    Only a text above one of the parser's limits is looked at.  Its flat lists
    and objects become a 0 until nothing is left to replace; a valid text ends as one value.
    """
    opened = f"length({text}) - length(translate({text}, '[{{', ''))"
    large = (f"octet_length({text}) > {PARSER_BYTES} OR {text} RLIKE '[0-9]{{{PARSER_DIGITS}}}' "
             f"OR {opened} >= {PARSER_DEPTH - 2} OR {text} RLIKE '\"[^\"]{{{PARSER_NAME}}}'")
    bare = f"regexp_replace(regexp_replace({text}, {_sql_string(_STRING)}, '\"\"'), {_sql_string(_NUMBER)}, '0')"
    bare = f"regexp_replace({bare}, {_sql_string('([^a-z0-9])[ \\t\\r\\n]++|[ \\t\\r\\n]++(?=[^a-z0-9])')}, '$1')"
    folded = (f"aggregate(sequence(0, {opened}), {bare}, "
              f"(left_over, i) -> regexp_replace(left_over, {_sql_string(_FLAT)}, '0'))")
    return f"CASE WHEN {large} THEN {folded} RLIKE {_sql_string('^' + _PLAIN + '$')} ELSE false END"


def fence(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Pass every column through a generator so later filters stay above it.

    The optimizer pushes a filter below the projections that compute its
    inputs and substitutes their expressions, so a filter on a column derived
    from a parse would parse every line again (and grow the plan with each
    step).  Columns produced by a generator cannot be substituted, which
    stops the push-down here.  With ``condition``, rows where it is not true
    are dropped in the same step.
    """
    packed = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    if condition is not None:
        packed = F.when(condition, packed)
    return df.select(F.inline(F.array_compact(F.array(packed))))


def strip_bom(text: Column) -> Column:
    """Drop one leading U+FEFF, as file readers keep it in the first line."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)


def with_strict_json(df: DataFrame, text: Column, kind_col: str, root_col: str,
                     *, bom: bool = False) -> DataFrame:
    """Add ``kind_col`` (blank / not_json / not_object / object / beyond_limit) and ``root_col``.

    ``root_col`` is the parsed root as a VARIANT when the text is exactly one
    JSON text (object or not), else NULL.  A NULL text gives NULL for both.
    With ``bom=True`` one leading U+FEFF is ignored first.  Of repeated member
    names the last value counts; the session setting for that is made here.
    A valid text that exceeds a limit of the parser is ``beyond_limit`` and has
    no root; callers must not take it for a bad one.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = "__jl_text"
    w = "__jl_wrapped"
    src = strip_bom(text) if bom else text
    staged = fence(df.withColumn(t, F.btrim(src, F.lit(JSON_WHITESPACE)))
                     .withColumn(w, F.expr(f"try_parse_json(concat('[[', {t}, ']]'))")))
    single = (f"{w} IS NOT NULL AND try_variant_get({w}, '$[1]') IS NULL "
              f"AND try_variant_get({w}, '$[0][1]') IS NULL "
              f"AND try_variant_get({w}, '$[0][0]') IS NOT NULL")
    needs_check = f"(NOT startswith({t}, '{{') OR {t} RLIKE {_EARLY_CLOSE})"
    closes_once = f"coalesce(size(json_object_keys(concat('{{\"k\":', {t}, '}}'))) = 1, false)"
    kind = F.expr(f"""
        CASE WHEN {t} IS NULL THEN NULL
             WHEN {t} = '' THEN '{BLANK}'
             WHEN {w} IS NULL AND {beyond_limit(t)} THEN '{BEYOND_LIMIT}'
             WHEN NOT ({single}) THEN '{NOT_JSON}'
             WHEN {needs_check} AND NOT {closes_once} THEN '{NOT_JSON}'
             WHEN startswith({t}, '{{') THEN '{OBJECT}'
             ELSE '{NOT_OBJECT}' END""")
    staged = staged.withColumn(kind_col, kind)
    root = F.expr(f"CASE WHEN {kind_col} IN ('{OBJECT}', '{NOT_OBJECT}') "
                  f"THEN try_variant_get({w}, '$[0][0]') END")
    return staged.withColumn(root_col, root).drop(t, w)


def with_hit_document(df: DataFrame, root_col: str, doc_col: str, quoted_col: str | None = None,
                      number_text: Callable[[Column], Column] | None = None, inner_kind_col: str | None = None) -> DataFrame:
    """Add the hit's document as ``MAP<STRING, VARIANT>`` (NULL when there is none).

    The document is member ``_source`` (exact case) when it is an object,
    ``{}`` included, or the object that a string ``_source`` holds exactly.
    Absent, JSON null, other strings, numbers, booleans and lists give none.
    A string that holds JSON beyond the parser's limits raises, unless
    ``inner_kind_col`` asks for the outcome of parsing it instead.

    ``quoted_col`` names a column with the hit parsed from its text with quoted
    numbers (or NULL); it becomes the document's.  Where the document is in a
    string, it is made here if ``number_text`` holds for that.
    """
    src = "__jl_source"
    src_map = "__jl_source_map"
    staged = (df.withColumn(src, F.expr(f"try_variant_get({root_col}, '$._source')"))
                .withColumn(src_map, F.expr(f"try_variant_get({root_col}, '$._source', 'map<string,variant>')")))
    kind = F.expr(f"""
        CASE WHEN {root_col} IS NULL THEN NULL
             WHEN {src} IS NULL THEN 'missing'
             WHEN {src_map} IS NOT NULL THEN 'object'
             WHEN is_variant_null({src}) THEN 'null'
             WHEN schema_of_variant({src}) = 'STRING' THEN 'string'
             ELSE 'other' END""")
    inner = "__jl_inner"
    staged = staged.withColumn("__jl_source_kind", kind).withColumn(
        inner, F.expr(f"CASE WHEN __jl_source_kind = 'string' THEN variant_get({src}, '$', 'string') END"))
    staged = with_strict_json(staged, F.col(inner), "__jl_inner_kind", "__jl_inner_root")
    lost = "" if inner_kind_col else f"WHEN __jl_inner_kind = '{BEYOND_LIMIT}' THEN raise_error({_sql_string('JSON in a string beyond the limits of the parser')})"
    out = staged.withColumn(doc_col, F.expr(f"""
        CASE WHEN __jl_source_kind = 'object' THEN {src_map}
             {lost}
             WHEN __jl_inner_kind = '{OBJECT}'
             THEN try_variant_get(__jl_inner_root, '$', 'map<string,variant>') END"""))
    if quoted_col:
        inside = F.when((F.col("__jl_inner_kind") == OBJECT) & number_text(F.col("__jl_inner_root")), F.try_parse_json(quote_numbers(F.col(inner))))
        out = out.withColumn(quoted_col, F.when(F.col("__jl_source_kind") == "string", inside)
                             .otherwise(F.try_variant_get(F.col(quoted_col), "$._source", "variant")))
    if inner_kind_col:
        out = out.withColumn(inner_kind_col, F.col("__jl_inner_kind"))
    return fence(out.drop(src, src_map, inner, "__jl_source_kind", "__jl_inner_kind", "__jl_inner_root"))


def is_object(value: Column) -> Column:
    """True for a JSON object.  Probing one absent field is a single key
    lookup, unlike ``schema_of_variant``, which walks the whole value."""
    return F.try_variant_get(value, "$", "struct<`__jl_probe`:int>").isNotNull()


def kind_of(value: Column) -> Column:
    """``object``, ``string``, ``null``, ``missing`` (SQL NULL) or ``other``."""
    scalar_kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), "missing")
             .when(is_object(value), "object")
             .when(F.is_variant_null(value), "null")
             .when(scalar_kind == "STRING", "string")
             .otherwise("other"))


def member_text(value: Column, quoted: Column | None = None, name: str | None = None) -> Column:
    """A JSON member as text: strings as is, numbers and booleans as JSON text,
    objects and lists as compact JSON; absent or JSON null gives NULL.

    ``quoted`` is the object that holds it as member ``name``, parsed with quoted
    numbers, where it was; a number then keeps the text it was written with."""
    text = value.cast("string")
    if quoted is None:
        return text
    return F.when(quoted.isNull() | ~is_respelled(value), text).otherwise(F.try_variant_get(quoted, f"$.{name}", "string"))


def drop_top_level_nulls(doc: Column) -> Column:
    """Remove top-level members whose value is JSON null; nested nulls stay."""
    return F.map_filter(doc, lambda k, v: ~F.is_variant_null(v))


def serialize(doc: Column) -> Column:
    """One line of compact JSON for a ``MAP<STRING, VARIANT>`` document."""
    return F.to_json(doc)


def envelope_string(root: Column, member: str) -> Column:
    """Top-level member ``member`` when it is a JSON string, else NULL."""
    v = F.try_variant_get(root, f"$.{member}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def envelope_number(root: Column, member: str) -> Column:
    """Top-level member ``member`` as DOUBLE when it is a JSON number, else NULL."""
    v = F.try_variant_get(root, f"$.{member}", "variant")
    kind = F.schema_of_variant(v)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(root, f"$.{member}", "double"))

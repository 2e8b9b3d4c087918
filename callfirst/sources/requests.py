"""Parse and encode scoring requests, ``{"records": [{...}, ...]}``, and their responses.

Clients send inconsistent types and fields, and an omitted field does not mean the same as an explicit
null. Bodies are therefore parsed as variants, which preserve that distinction, rather than with a fixed
schema. Each request is a single input row, so request-level operations need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callfirst.functions.json_values import (
    kind_of,
    number_of,
    parse_document,
    string_of,
    with_numbers_as_strings,
    within_parser_limits,
)
from callfirst.functions.text import array_of, literal, quoted, to_time
from callfirst.operators.columns import FeatureList
from callfirst.plans.frames import (
    prevent_filter_pushdown,
    with_sql_columns,
    aggregate_by,
)
from callfirst.plans.sizing import repartition_if_small
from callfirst.schema import CONTEXT_COLUMNS, NUMERIC_COLUMNS, REQUEST_SCHEMA

LEAD_INPUT_FEATURES = FeatureList(CONTEXT_COLUMNS + NUMERIC_COLUMNS, CONTEXT_COLUMNS)

RESPONSE_SCHEMA = "request_id bigint, predictions array<struct<lead_id: string, conversion_probability: double>>"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_RECORD_ID_EXPRS = (
    "request_id",
    "received_ts",
    "position",
    "r.identities.lead_id",
    f"{to_time('r.identities.time')} AS assignment_ts",
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key, as most JSON parsers do. Request jobs call this first."""
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_requests(
    requests_df: DataFrame, processed_df: DataFrame | None = None
) -> DataFrame:
    """Parse and validate each request, adding ``status`` and ``n_records``.

    Requests are deduplicated by ``request_id``, and those already in ``processed_df`` are skipped. A body
    that fails to parse is retried without its oversized extra fields. The result is the ``parsed_df``
    input to the other functions in this module.
    """
    if requests_df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"Set {_ALLOW_DUPLICATE_KEYS_CONF} to true, or a repeated key would spoil its request."
        )
    new_requests_df = repartition_if_small(
        requests_df.select(*REQUEST_SCHEMA.names), "request_id"
    ).dropDuplicates(["request_id"])
    if processed_df is not None:
        new_requests_df = new_requests_df.join(processed_df, "request_id", "left_anti")
    trimmed_body_expr = within_parser_limits(
        "body", spared=["lead_id", "assignment_ts", *LEAD_INPUT_FEATURES.categorical]
    )
    retry_parse_expr = f"IF(readable = body, first_try, {parse_document('readable')})"
    parsed_df = (
        new_requests_df.selectExpr(
            "*", f"{prevent_filter_pushdown(parse_document('body'))} AS first_try"
        )
        .selectExpr(
            "*",
            f"{prevent_filter_pushdown(f'IF(first_try IS NULL, {trimmed_body_expr}, body)')} AS readable",
        )
        .selectExpr(
            *new_requests_df.columns,
            "readable",
            f"{prevent_filter_pushdown(retry_parse_expr)} AS document",
        )
    )
    record_key_expr = f"struct({string_of('r.lead_id')} AS lead_id, {string_of('r.assignment_ts')} AS time)"
    key_array_expr = f"transform({_records_array_expr(['lead_id', 'assignment_ts'])}, r -> IF(r IS NULL, NULL, {record_key_expr}))"
    status_expr = f"""
        CASE WHEN document IS NULL THEN 'bad_json'
             WHEN identities IS NULL THEN 'bad_envelope'
             WHEN exists(identities, r -> r.lead_id IS NULL OR r.time IS NULL) THEN 'bad_record'
             WHEN exists(identities, r -> {to_time("r.time")} IS NULL) THEN 'bad_time'
             WHEN size(array_distinct(identities.lead_id)) < size(identities) THEN 'repeated_id'
             ELSE 'ok' END"""
    keyed_df = parsed_df.selectExpr(
        "*", f"{prevent_filter_pushdown(key_array_expr)} AS identities"
    )
    return with_sql_columns(
        keyed_df, status=status_expr, n_records="array_size(identities)"
    )


def verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return the original request columns with ``status`` and ``n_records``."""
    return parsed_df.select(*REQUEST_SCHEMA.names, "status", "n_records")


def validate_records(parsed_df: DataFrame) -> DataFrame:
    """Assign a ``status`` to each element of every records array, to show why a request is invalid."""
    raw_records_expr = "IF(identities IS NULL, NULL, from_json(readable, 'records array<string>').records)"
    records_df = with_sql_columns(parsed_df, texts=raw_records_expr).selectExpr(
        "request_id", "posexplode(arrays_zip(identities, texts)) AS (position, r)"
    )
    typed_df = with_sql_columns(
        records_df,
        lead_id="r.identities.lead_id",
        assignment_ts=to_time("r.identities.time"),
    )
    status_expr = """
        CASE WHEN r.identities IS NULL THEN 'not_object'
             WHEN lead_id IS NULL THEN 'no_id'
             WHEN assignment_ts IS NULL THEN 'bad_time'
             WHEN count(*) OVER (PARTITION BY request_id, lead_id) > 1 THEN 'repeated_id'
             ELSE 'ok' END"""
    return with_sql_columns(typed_df, status=status_expr, record="r.texts").drop("r")


def explode_record_fields(parsed_df: DataFrame) -> DataFrame:
    """Return one row per submitted field of every record, valid or not, with its JSON type in ``kind``."""
    records_expr = (
        "try_variant_get(document, '$.records', 'array<map<string, variant>>')"
    )
    fields_df = parsed_df.selectExpr(
        "request_id", f"posexplode({records_expr}) AS (position, record)"
    ).selectExpr("request_id", "position", "explode(record) AS (field, value)")
    return with_sql_columns(
        with_sql_columns(fields_df, kind=kind_of("value")),
        text_value="IF(kind = 'string', CAST(value AS STRING), NULL)",
        number_value="IF(kind = 'number', CAST(value AS DOUBLE), NULL)",
    ).drop("value")


def extract_typed_records(
    parsed_df: DataFrame, features: FeatureList = LEAD_INPUT_FEATURES
) -> DataFrame:
    """Return the records of valid requests as lead rows, with a typed column for each of ``features``.

    A numeric feature is null unless it is a JSON number or a numeric string. A non-string categorical
    value is converted to its JSON text. Omitted fields are null.
    """
    return explode_valid_records(
        unpack_requests(parsed_df, features, aligned=False), features
    )


def extract_aligned_records(
    parsed_df: DataFrame, features: FeatureList = LEAD_INPUT_FEATURES
) -> DataFrame:
    """Extract records like ``extract_typed_records``, aligning each request to the model's inputs separately.

    A field omitted from every record of a request is treated as a missing column and filled with 0 or
    ``missing``. A field omitted from only some records stays null in those. Booleans are cast to 1 and 0.
    """
    return explode_valid_records(
        unpack_requests(parsed_df, features, aligned=True), features
    )


def unpack_requests(
    parsed_df: DataFrame, features: FeatureList, aligned: bool
) -> DataFrame:
    """Return each request's validation result, with its record values if valid or its raw body if not.

    Persisting the result lets ``verdicts`` and ``explode_valid_records`` run without reparsing. Values are
    converted with array transforms, which keeps the query plan small for any number of features.
    """
    field_names = [*features.names, "lead_id"]
    values_expr = array_of(f"r.{quoted(name)}" for name in field_names)
    record_values_expr = prevent_filter_pushdown(
        f"IF(status = 'ok', transform({_records_array_expr(field_names)}, r -> {values_expr}), NULL)"
    )
    numeric_indices_expr = array_of(
        (str(field_names.index(name)) for name in features.numeric), "INT"
    )
    # Variants normalise numbers, so read categorical values such as 3.0 from the body to preserve their text.
    stringified_body_expr = with_numbers_as_strings(
        "IF(status = 'ok', readable, NULL)", features.categorical
    )
    categorical_schema = literal(
        f"records {_records_array_type(features.categorical, 'string')}"
    )
    unpacked_df = with_sql_columns(
        parsed_df.selectExpr("*", f"{record_values_expr} AS sent"),
        body="IF(status = 'ok', NULL, body)",
        absent=f"transform(get(sent, 0), (value, i) -> {aligned} AND forall(sent, r -> r[i] IS NULL))",
        numbers=f"transform(sent, r -> transform({numeric_indices_expr}, i -> {number_of('r[i]', booleans=aligned)}))",
        texts=(
            f"from_json({stringified_body_expr}, {categorical_schema}).records"
            if features.categorical
            else array_of([], "STRING")
        ),
    )
    return unpacked_df.select(
        *verdicts(parsed_df).columns, "identities", "absent", "numbers", "texts"
    )


def explode_valid_records(unpacked_df: DataFrame, features: FeatureList) -> DataFrame:
    """Explode the valid requests in ``unpacked_df`` into one lead row per record."""
    explode_expr = "posexplode(arrays_zip(identities, numbers, texts)) AS (position, r)"
    feature_exprs = (
        f"IF(absent[{i}], {features.filler(name)}, {_field_value_expr(name, features)}) AS {quoted(name)}"
        for i, name in enumerate(features.names)
    )
    return (
        unpacked_df.filter("status = 'ok'")
        .selectExpr("*", explode_expr)
        .selectExpr(*_RECORD_ID_EXPRS, *feature_exprs)
    )


def _field_value_expr(name: str, features: FeatureList) -> str:
    return (
        f"r.texts.{quoted(name)}"
        if name in features.categorical
        else f"r.numbers[{features.numeric.index(name)}]"
    )


def _records_array_expr(names: Sequence[str]) -> str:
    """Build SQL for the records array with only the fields in ``names``. Non-object elements become null."""
    return f"try_variant_get(document, '$.records', {literal(_records_array_type(names, 'variant'))})"


def _records_array_type(names: Sequence[str], field_type: str) -> str:
    fields = ", ".join(f"{quoted(name)}: {field_type}" for name in names)
    return f"array<struct<{fields}>>"


def encode_requests(records_df: DataFrame) -> DataFrame:
    """Build one JSON ``body`` per ``request_id``, encoding the other columns as records in ``position`` order."""
    fields = [
        quoted(name)
        for name in records_df.columns
        if name not in ("request_id", "position")
    ]
    json_options = (
        "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss')"
    )
    encoded_df = with_sql_columns(
        records_df, record=f"to_json(struct({', '.join(fields)}), {json_options})"
    )
    sorted_records_expr = "sort_array(collect_list(struct(position, record))).record"
    return aggregate_by(
        encoded_df,
        ["request_id"],
        body=f"""concat('{{"records": [', array_join({sorted_records_expr}, ', '), ']}}')""",
    )


def encode_responses(accepted_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Build one response per accepted request, including empty requests, with predictions in record order."""
    prediction_expr = (
        "struct(position, struct(lead_id, conversion_probability) AS prediction)"
    )
    predictions_df = aggregate_by(
        scores_df,
        ["request_id"],
        predictions=f"sort_array(collect_list({prediction_expr})).prediction",
    )
    responses_df = accepted_df.select("request_id").join(
        predictions_df, "request_id", "left"
    )
    return with_sql_columns(responses_df, predictions="nvl(predictions, array())")


def explode_predictions(responses_df: DataFrame) -> DataFrame:
    """Explode ``responses_df`` into one row per prediction, with its ``position``."""
    return responses_df.selectExpr(
        "request_id", "posexplode(predictions) AS (position, p)"
    ).select("request_id", "position", "p.*")

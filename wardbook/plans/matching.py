"""Entity resolution for people registered under multiple patient IDs.

Candidate registrations are grouped by selective blocking keys. Each block is sorted by its attributes
and each registration is compared with the previous one, which chains all those with the same name and
birth date into a component. A large block therefore costs one comparison per row, and is range-partitioned
like any other hot key. The components of a block are then joined on sub-block keys, at least one of which
is shared by any two matching registrations. The result is equivalent to comparing all pairs in every block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.sql import named
from wardbook.functions.text import (
    drop_abbreviations_sql,
    letter_hash_sums_sql,
    normalize_words,
    within_one_typo_sql,
)
from wardbook.operators.graph import connected_components
from wardbook.operators.ordered import last_before, with_running_aggregates
from wardbook.operators.skew import lookup_join
from wardbook.sources.scratch import materialize

# Each rule is (array, scalar). Two registrations are candidates if they share an array element and the scalar.
MATCH_RULES = {
    "name+birth_date": ("spellings", "birthday"),
    "name+address": ("spellings", "home"),
    "name+health_card": ("spellings", "health_card"),
    "birth_date+health_card": ("array(birthday)", "health_card"),
}

# Normalized placeholder values that clerks enter for a missing name or address.
PLACEHOLDERS = ("", "null", "none", "na", "n a", "unknown")

# Address words and their standard abbreviations.
ADDRESS_WORDS = {
    "apartment": "apt",
    "avenue": "ave",
    "building": "bldg",
    "close": "cl",
    "colony": "col",
    "drive": "dr",
    "lane": "ln",
    "near": "nr",
    "opposite": "opp",
    "road": "rd",
    "square": "sq",
    "street": "st",
}

_PAIRS_PER_LANE = 20_000
_DETAILS = ["birth_date", "name", "address", "health_card", "patient_id"]
_house_numbers = "filter({}, word -> word RLIKE '[0-9]')".format


def find_duplicate_registrations(patients: DataFrame) -> DataFrame:
    """Find patient IDs that likely belong to the same person, for manual review.

    Two registrations are linked if no attribute conflicts and at least one confirms the match. Names conflict
    if they differ by more than one typo. Different birth dates conflict unless day and month are swapped, or they
    differ by one digit and are within a year. An equal birth date, equal health card or similar address confirms.

    ``person_id`` is the person's lowest patient ID and ``matched_on`` lists the ``MATCH_RULES`` behind a row's links.
    """
    details = materialize(_normalize_details(patients), "details")
    members = materialize(
        _build_blocks(details).join(
            details.select(*_DETAILS, "birthday"), "patient_id"
        ),
        "candidates",
    )
    lag_aggs = {"other": last_before(F.struct(*_DETAILS))}
    neighbours = with_running_aggregates(
        members, ["key", "rule"], _DETAILS, lag_aggs
    ).drop("key", "birthday")
    pairs = neighbours.unionByName(
        _with_details(_pairs_across_components(members), details)
    ).filter(_is_same_person())
    edges = materialize(
        pairs.selectExpr("patient_id AS a", "other.patient_id AS b", "rule").distinct(),
        "matches",
    )

    rule_names = ", ".join(f"'{rule}'" for rule in MATCH_RULES)
    matched_on = (
        edges.selectExpr(
            "explode(array(a, b)) AS patient_id", f"array({rule_names})[rule] AS rule"
        )
        .groupBy("patient_id")
        .agg(*named(matched_on="array_sort(collect_set(rule))"))
    )
    return (
        connected_components(edges)
        .toDF("patient_id", "person_id", "registrations")
        .join(matched_on, "patient_id")
    )


def _is_same_person() -> str:
    """Build the SQL predicate that matches a registration against ``other``. Null attributes do not conflict."""
    year, month, day = (
        f"{part}({{0}}birth_date)".format for part in ("year", "month", "day")
    )
    swapped = f"{year('')} = {year('other.')} AND {month('')} = {day('other.')} AND {day('')} = {month('other.')}"
    mistyped = (
        "levenshtein(string(birth_date), string(other.birth_date), 1) >= 0"
        " AND abs(datediff(birth_date, other.birth_date)) <= 366"
    )
    same_house_number = (
        f"{_house_numbers('address')} = {_house_numbers('other.address')}"
    )
    similar_address = (
        f"{same_house_number} AND {within_one_typo_sql('address', 'other.address')}"
    )
    return f"""(name IS NULL OR other.name IS NULL OR {within_one_typo_sql('name', 'other.name')})
        AND ({mistyped} OR {swapped}) IS NOT FALSE
        AND (birth_date = other.birth_date OR health_card = other.health_card OR {similar_address})"""


def _pairs_across_components(members: DataFrame) -> DataFrame:
    """Generate candidates ``a, b, rule``, including a matching pair for any two components of a block that have one.

    Registrations that agree on all attributes not fixed by their sub-block key compare identically, so the lowest
    patient ID represents them. Hot keys, such as the one for a block's null birth dates, are salted by ``lane``:
    the build side (``offers``) is split across salts and the probe side (``seeks``) is replicated to each.
    """
    is_mixed = named(
        mixed="min(struct(birth_date, name)) < max(struct(birth_date, name))"
    )
    mixed_blocks = materialize(
        members.groupBy("key", "rule").agg(*is_mixed).filter("mixed"), "mixed-blocks"
    )
    keyed = lookup_join(members, mixed_blocks, ["key", "rule"], "left_semi")
    keyed = keyed.selectExpr(
        "rule", "patient_id", f"inline({_sub_block_keys()})"
    ).filter("seeks OR offers")
    deduped = keyed.groupBy("finer", "rule", "variant", "seeks", "offers").agg(
        *named(patient_id="min(patient_id)")
    )
    deduped = materialize(deduped.drop("variant"), "stand-ins")
    salts = named(
        lanes=f"least(1 + (1 + count_if(seeks)) * count_if(offers) DIV {_PAIRS_PER_LANE}, count_if(offers))"
    )
    hot_keys = materialize(
        deduped.groupBy("finer", "rule").agg(*salts).filter("lanes > 1"), "crowded-keys"
    )
    deduped = lookup_join(deduped, hot_keys, ["finer", "rule"]).fillna(1, ["lanes"])
    all_salts = "explode(sequence(0L, lanes - 1)) AS lane"
    row_salt = "pmod(xxhash64(patient_id), lanes) AS lane"
    probe_side = deduped.filter("seeks").selectExpr(
        "finer", "rule", all_salts, "patient_id AS a"
    )
    build_side = deduped.filter("offers").selectExpr(
        "finer", "rule", row_salt, "patient_id AS b"
    )
    pairs = probe_side.join(build_side, ["finer", "rule", "lane"]).filter("a <> b")
    return materialize(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "rule").distinct(),
        "pairs",
    )


def _sub_block_keys() -> str:
    """Build the SQL expression for a registration's sub-block keys.

    Any two matching registrations share a key with one on the probe side (``seeks``) and the other on the
    build side (``offers``). The keys must tolerate every difference that ``_is_same_person`` does.
    """

    def key_sql(
        parts: str,
        seeks: str = "true",
        offers: str = "true",
        variant: str = "birth_date, name",
    ) -> str:
        hashes = f"'finer', xxhash64(key, {parts}), 'variant', xxhash64({variant})"
        return f"named_struct({hashes}, 'seeks', {seeks}, 'offers', {offers})"

    def transform_sql(array_expr: str, element_expr: str) -> str:
        return f"transform(array_compact(coalesce({array_expr}, array())), value -> {element_expr})"

    # Dates within a year of each other can differ in a day digit, a month digit or the last digit of the year.
    mask = (
        "overlay(string(birth_date) PLACING '?' FROM length(string(birth_date)) - back)"
    )
    masked_dates = f"transform(array(0, 1, 3, 4, 6), back -> {mask})"
    fuzzy_date_keys = [
        transform_sql(masked_dates, key_sql("'mistyped', value")),
        transform_sql("array(birthday)", key_sql("'swapped', value")),
        transform_sql("array('undated')", key_sql("value", seeks="birth_date IS NULL")),
    ]
    fuzzy_name_keys = [
        transform_sql(letter_hash_sums_sql("name"), key_sql("'spelling', value")),
        transform_sql("array('unnamed')", key_sql("value", seeks="name IS NULL")),
    ]
    # The address is only needed to confirm swapped dates, so the two day/month orders go on opposite join sides.
    addr_hashes = f"if(day(birth_date) <= 12, {letter_hash_sums_sql('array_distinct(address)')}, NULL)"
    join_sides = (
        "day(birth_date) < month(birth_date)",
        "day(birth_date) > month(birth_date)",
    )
    addr_keys = transform_sql(
        addr_hashes,
        key_sql("'address', house, value", *join_sides, "birth_date, name, address"),
    )
    confirmation_keys = [
        transform_sql("array(birth_date)", key_sql("'date', value")),
        transform_sql("array(health_card)", key_sql("'card', value")),
        f"transform(array(xxhash64({_house_numbers('address')})), house -> {addr_keys})[0]",
    ]
    keys_by_rule = {
        "name+birth_date": confirmation_keys,
        "name+address": fuzzy_date_keys,
        "name+health_card": fuzzy_date_keys,
        "birth_date+health_card": fuzzy_name_keys,
    }
    cases = (
        f"WHEN {rule_id} THEN concat({', '.join(keys_by_rule[rule])})"
        for rule_id, rule in enumerate(MATCH_RULES)
    )
    return f"CASE rule {' '.join(cases)} END"


def _with_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Return each pair's ``rule``, the attributes of the registration that sorts last, and the ``other`` struct."""
    records = details.select("patient_id", F.struct(*_DETAILS))
    with_a = lookup_join(pairs, records.toDF("a", "a_details"), ["a"], "inner")
    with_both = lookup_join(
        with_a, records.toDF("b", "b_details"), ["b"], "inner", census=pairs
    )
    ordered = named(
        later="greatest(a_details, b_details)", other="least(a_details, b_details)"
    )
    return with_both.select("rule", F.inline(F.array(F.struct(*ordered)))).select(
        "rule", "later.*", "other"
    )


def _build_blocks(details: DataFrame) -> DataFrame:
    """Return ``key, rule, patient_id`` for every blocking key shared by multiple registrations."""
    key_exprs = [
        f"transform(if({scalar_col} IS NULL, array(), array_compact(coalesce({array_expr}, array()))),"
        f" detail -> named_struct('key', xxhash64(detail, {scalar_col}), 'rule', {rule_id}))"
        for rule_id, (array_expr, scalar_col) in enumerate(MATCH_RULES.values())
    ]
    keyed = details.selectExpr(f"inline(concat({', '.join(key_exprs)}))", "patient_id")
    shared_keys = materialize(
        keyed.groupBy("key", "rule").count().filter("count > 1").drop("count"),
        "shared-keys",
    )
    return lookup_join(keyed, shared_keys, ["key", "rule"], "left_semi")


def _normalize_details(patients: DataFrame) -> DataFrame:
    """Normalize ``name`` and ``address`` to token arrays (null if missing) and add the blocking columns."""
    placeholders = ", ".join(f"'{text}'" for text in PLACEHOLDERS)
    clean = f"if(array_join({{0}}, ' ') IN ({placeholders}), NULL, {{1}})".format
    abbreviations = ", ".join(
        f"'{word}', '{abbreviation}'" for word, abbreviation in ADDRESS_WORDS.items()
    )
    abbreviated = (
        f"transform(address, word -> coalesce(map({abbreviations})[word], word))"
    )
    swap_invariant_hash = "xxhash64(year(birth_date), sort_array(array(month(birth_date), day(birth_date))))"
    base_cols = ["patient_id", "birth_date", "health_card"]
    return (
        patients.withColumns(
            {
                "name": normalize_words(F.col("full_name")),
                "address": normalize_words(F.col("address")),
            }
        )
        .select(
            *base_cols,
            *named(
                name=clean("name", drop_abbreviations_sql("name")),
                address=clean("address", abbreviated),
            ),
        )
        .select(
            "*",
            *named(
                spellings=letter_hash_sums_sql("name"),
                birthday=f"if(birth_date IS NULL, NULL, {swap_invariant_hash})",
                home="if(address IS NULL, NULL, xxhash64(address))",
            ),
        )
    )

"""Identity resolution: find linked and duplicate user accounts.

Accounts that share a key are each linked to the first account with that key rather than pairwise,
so the cost stays linear even if a third of all customers use the same email address.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wearmart.functions.names import (
    name_similarity,
    normalize_name,
    fuzzy_blocking_keys,
    remove_vowels,
    all_words_match,
)
from wearmart.functions.text import trimmed_lower, trimmed_upper
from wearmart.operators.components import find_connected_components
from wearmart.operators.skew import lookup_join, with_group_totals
from wearmart.schemas import DEVICE_KEY
from wearmart.scratch import materialize
from wearmart.session import estimate_size_bytes, estimate_partition_count

# Match weight of each shared attribute, given a similar name. "email" is the full address and
# "mailbox" is its local part (before the @).
EVIDENCE_WEIGHTS = {
    "email": 1.0,
    "mailbox": 1.0,
    "prosthesis": 0.95,
    "country": 0.8,
    "name": 0.6,
}

# Attributes that unrelated users can share. Down-weighted when the name is common among those users.
_WEAK_EVIDENCE = ["mailbox", "country", "name"]

# Above this many accounts, users with the same name are assumed to be different people.
_MAX_ACCOUNTS_PER_PERSON = 5

# Generic role-based local parts, which identify no one without their domain.
_ROLE_MAILBOXES = [
    "admin",
    "contact",
    "hello",
    "info",
    "mail",
    "office",
    "service",
    "support",
]

# Approximate number of match keys generated per record.
_KEYS_PER_RECORD = 90


def group_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group users that are transitively linked by shared prostheses or email addresses."""
    link_keys = create_map(
        lit("prosthesis"),
        col("prosthesis_id"),
        lit("email"),
        nullif(trimmed_lower(col("email")), lit("")),
    )
    user_keys = customers.select(col("user_id").alias("node"), explode(link_keys))
    user_keys = user_keys.filter(col("value").isNotNull())
    components = find_connected_components(
        with_group_totals(user_keys, ["key", "value"], other=F.min("node"))
    )
    members = (
        customers.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_user_id"))
    )
    return with_group_totals(members, ["group_user_id"], group_size=count("*"))


def find_duplicate_registrations(
    customers: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Find users who are likely the same person as ``duplicate_of``, a user with a lower id.

    Two records match if their names differ by at most a typo. If they share a mailbox or a
    prosthesis, vowel differences are also allowed. A shared email address or device alone is not
    a match, since families and clinics share them. Neither is a name alone if the countries differ.
    ``score`` (at most 1) is the name similarity times the weight of the best ``evidence``. Weak
    evidence is down-weighted by the number of other users sharing it once there are more accounts
    than one person is likely to have. A full email address or a prosthesis is never down-weighted.
    """
    records = _normalize_and_index_records(customers)
    attributes = records.select(
        "record", struct("user_id", "client_name", "plain", "country")
    )
    matches = materialize(_match_records(records), "matches")
    matches = lookup_join(
        matches, attributes.toDF("first", "other"), ["first"], "inner"
    )

    countries_differ = coalesce(col("own.country") != col("other.country"), lit(False))
    scored_match = struct(
        (col("weight") * col("name_similarity")).alias("score"),
        "evidence",
        "name_similarity",
        "own.client_name",
        col("other.client_name").alias("duplicate_client_name"),
    )
    return (
        matches.join(attributes.toDF("record", "own"), "record")
        .filter((col("evidence") != "name") | ~countries_differ)
        .filter(all_words_match(col("own.plain"), col("other.plain")))
        .withColumn(
            "name_similarity", name_similarity(col("own.plain"), col("other.plain"))
        )
        .groupBy("own.user_id", col("other.user_id").alias("duplicate_of"))
        .agg(F.max(scored_match).alias("best"))
        .select("user_id", "duplicate_of", "best.*")
        .filter(col("score") >= min_score)
    )


def _normalize_and_index_records(customers: DataFrame) -> DataFrame:
    """Normalize the records that have a name and assign each a ``record`` surrogate key.

    Surrogate keys follow the order of the ids and replace them in the large match key table. They
    are based on a total ordering, so they are stable across task retries.
    """
    num_partitions = estimate_partition_count(
        customers.sparkSession, _KEYS_PER_RECORD * estimate_size_bytes(customers)
    )
    sorted_customers = customers.repartitionByRange(
        num_partitions, *DEVICE_KEY
    ).sortWithinPartitions(*DEVICE_KEY)
    email = trimmed_lower(col("email"))
    mailbox = substring_index(email, "@", 1)
    records = sorted_customers.select(
        monotonically_increasing_id().alias("record"),
        *DEVICE_KEY,
        "client_name",
        normalize_name(col("client_name")).alias("plain"),
        when(email.like("_%@_%"), email).alias("email"),
        when(mailbox.isin(_ROLE_MAILBOXES), email).otherwise(mailbox).alias("mailbox"),
        nullif(trimmed_upper(col("country")), lit("")).alias("country"),
    )
    return materialize(records, "customer-names").filter(col("plain") != "")


def _match_records(records: DataFrame) -> DataFrame:
    """Pair each record with the ``first`` record of another user that shares one of its match keys."""
    match_keys = materialize(_build_match_keys(records), "match-keys")
    evidence = lit(list(EVIDENCE_WEIGHTS))[col("clue")]
    weight = lit(list(EVIDENCE_WEIGHTS.values()))[col("clue")]
    is_common = evidence.isin(_WEAK_EVIDENCE) & (
        col("users") > _MAX_ACCOUNTS_PER_PERSON
    )
    frequency_penalty = when(is_common, col("users") - 1).otherwise(1)
    return (
        with_group_totals(match_keys, ["key"], first=F.min("record"), users=count("*"))
        .filter(col("record") != col("first"))
        .groupBy("record", "first", "clue")
        .agg(F.min("users").alias("users"))
        .select(
            "record",
            "first",
            evidence.alias("evidence"),
            (weight / frequency_penalty).alias("weight"),
        )
    )


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Return one row per user and ``key``, with its evidence type (``clue``) and first record.

    Each key is a hash of an attribute and a fuzzy blocking key of the name.
    """
    normalized_name = col("plain")
    blocking_rules = [
        # Also block on the full name, or an earlier relative with the same consonants would mask a group.
        ("email", col("email"), normalized_name),
        ("email", col("email"), remove_vowels(normalized_name)),
        ("mailbox", col("mailbox"), remove_vowels(normalized_name)),
        ("prosthesis", col("prosthesis_id"), remove_vowels(normalized_name)),
        ("country", col("country"), normalized_name),
        ("name", lit("any"), normalized_name),
    ]
    evidence_ids = {
        evidence: lit(index) for index, evidence in enumerate(EVIDENCE_WEIGHTS)
    }
    rule_structs = (
        struct(
            evidence_ids[evidence].alias("clue"),
            attribute.alias("detail"),
            name.alias("name"),
        )
        for evidence, attribute, name in blocking_rules
    )
    return (
        records.select(
            "record", xxhash64("user_id").alias("user"), inline(array(*rule_structs))
        )
        .filter(col("detail") != "")
        .withColumn("spelling", explode(fuzzy_blocking_keys(col("name"))))
        .groupBy(xxhash64("clue", "detail", "spelling").alias("key"), "clue", "user")
        .agg(F.min("record").alias("record"))
        .drop("user")
    )

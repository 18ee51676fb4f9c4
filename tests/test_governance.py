"""Tests for column masking, SQL access control, tagging, redaction and pseudonymisation."""

import pytest

from pulselake.governance import masks, tags
from pulselake.governance.policy import PERSONAL_DATA
from pulselake.governance.pseudonyms import pseudonymise
from pulselake.governance.sql_access import run_masked_query
from pulselake.jobs.setup import set_up
from pulselake.plans.profiles import get_current_profiles, profile_changes
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import USER_PROFILE, USERS
from tests.expected import assert_rows, collect_rows
from tests.feeds import (
    MESSAGES,
    timestamp_at,
    make_cdc_message,
    make_df,
    make_bronze_df,
)

# Synthetic MAC addresses mapped to their expected masked values.
MAC_MASKING_CASES = {
    "AA:BB:CC:DD:EE:FF": "AA:BB:CC:XX:XX:XX",
    "0a:1b:2c:3d:4e:5f": "0a:1b:2c:XX:XX:XX",
    "aa:b": "aa:b:XX:XX:XX",
    "": ":XX:XX:XX",
    None: None,
}


@pytest.fixture(scope="module")
def governed(spark) -> Lakehouse:
    """Return a lakehouse whose tables were loaded after masks and tags were applied."""
    lakehouse = Lakehouse.scratch(spark)
    set_up(lakehouse)
    lakehouse.store(
        USERS,
        make_df(
            spark,
            USERS.columns,
            [(1, 100, mac, timestamp_at(0)) for mac in MAC_MASKING_CASES],
        ),
    )
    lakehouse.store(
        USER_PROFILE,
        get_current_profiles(
            profile_changes(
                make_bronze_df(spark, MESSAGES, [make_cdc_message(1, "new", 0)])
            )
        ),
    )
    return lakehouse


@pytest.mark.parametrize("groups", [[], ["analysts"], ["ADMINS"]])
def test_unprivileged_groups_see_only_mac_vendor_prefix(governed, groups):
    assert_rows(
        masks.read_masked_table(governed, "users", groups),
        [(1, 100, mac, timestamp_at(0)) for mac in MAC_MASKING_CASES.values()],
    )


@pytest.mark.parametrize("groups", [["admins"], ["analysts", "data_engineers"]])
def test_privileged_groups_see_unmasked_mac_address(governed, groups):
    assert_rows(
        masks.read_masked_table(governed, "users", groups),
        [(1, 100, mac, timestamp_at(0)) for mac in MAC_MASKING_CASES],
    )


def test_read_is_denied_when_mask_is_missing(lakehouse):
    lakehouse.table(USERS)
    with pytest.raises(PermissionError, match="no mask"):
        masks.read_masked_table(lakehouse, "users", ["analysts"])


def test_tags_persist_after_reload_and_tagging_is_idempotent(governed):
    for _ in range(2):
        assert {
            table: tags.get_column_tags(governed, table) for table in PERSONAL_DATA
        } == PERSONAL_DATA
        tags.apply_tags(governed)


@pytest.mark.parametrize(
    ("clearance", "hidden"),
    [
        ("high", set()),
        ("medium", {"dob", "street_address"}),
        ("low", {"dob", "street_address", "first_name", "last_name", "sex", "gender"}),
        ("unheard-of", set(PERSONAL_DATA["user_profile"])),
    ],
)
def test_redacts_columns_above_clearance_level(governed, clearance, hidden):
    redacted_df = tags.redact(
        governed.read("user_profile"),
        tags.get_column_tags(governed, "user_profile"),
        clearance,
    )
    assert dict(redacted_df.dtypes) == USER_PROFILE.columns
    assert {
        name for name, value in redacted_df.first().asDict().items() if value is None
    } == hidden


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) FROM Users WHERE mac_address LIKE '%FF';",
        "WITH t AS (SELECT * FROM {database}.users) SELECT (SELECT count_if(mac_address = 'AA:BB:CC:DD:EE:FF') FROM t)",
    ],
)
def test_masks_apply_to_filters_ctes_and_subqueries(governed, statement):
    statement = statement.format(database=governed.settings.namespace)
    assert_rows(run_masked_query(governed, statement), [[0]])
    assert_rows(run_masked_query(governed, statement, ["admins"]), [[1]])


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM parquet.`{folder}`",
        "SELECT 1 WHERE EXISTS (SELECT * FROM IDENTIFIER('{database}.' || 'users') WHERE mac_address LIKE '%FF')",
        "SELECT java_method('java.lang.System', 'getenv', 'HOME')",
        "INSERT INTO IDENTIFIER('{database}.users') VALUES (1, 1, '', NULL)",
        "DROP TABLE users",
    ],
)
def test_rejects_sql_that_bypasses_masks(governed, statement):
    placeholders = {
        "database": governed.settings.namespace,
        "folder": governed.table(USERS).location,
    }
    with pytest.raises(PermissionError):
        run_masked_query(governed, statement.format(**placeholders))
    assert governed.read("users").count() == len(MAC_MASKING_CASES)


def test_pseudonyms_are_one_to_one_and_depend_on_secret(spark):
    user_ids = [*range(-500, 500), 2**31, 2**32, 2**63 - 1, -(2**63)]
    users_df = make_df(
        spark,
        {"user_id": "bigint", "mac_address": "string"},
        [(user_id, str(user_id)) for user_id in user_ids],
    )
    # Dummy secrets for testing only.
    rows, same_secret_rows, other_secret_rows = (
        collect_rows(pseudonymise(users_df, secret)) for secret in ("one", "one", "two")
    )
    assert rows == same_secret_rows and not set(rows) & set(other_secret_rows)
    assert all(len(set(column)) == len(user_ids) for column in zip(*rows, strict=True))
    assert not {pseudonym for pseudonym, _ in rows} & set(user_ids)
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(users_df, "")

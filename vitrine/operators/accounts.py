"""Account jobs: registrations, profile edits, duplicate e-mails, contact masks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.contacts import (digits_only, email_valid, mask_cep, mask_phone,
                                        name_valid, normalize_email, phone_valid)
from vitrine.functions.text import empty_to_null, unicode_trim
from vitrine.operators.carts import distinct_events
from vitrine.operators.ordering import id_base, left_join_nullable
from vitrine.session import cut_lineage
from vitrine.sources.shop import read_table, write_tables


@dataclass(frozen=True)
class Registrations:
    """Outcome of a registration batch: one report row per request, the new
    user rows, and the rejected requests with their errors."""

    report: DataFrame
    new_users: DataFrame
    rejected: DataFrame


def import_customers(requests: DataFrame, users: DataFrame) -> Registrations:
    """Validate registrations and accept those whose normalized e-mail is new.

    All field errors are reported.  An address is taken when it equals the
    normalized address of an existing user or of an accepted request with a
    lower seq; among valid requests sharing an address the lowest seq wins.
    New users get ids above every existing id, increasing with seq.
    """
    reg = requests.filter(F.col("op") == "register").select(
        "seq", "submitted_at", "name", "email", "phone",
        name_valid("name").alias("_name_ok"), email_valid("email").alias("_email_ok"),
        phone_valid("phone").alias("_phone_ok"))
    reg = reg.withColumn("norm", F.when(F.col("_email_ok"), normalize_email("email")))
    existing = users.select(normalize_email("email").alias("norm")).filter(F.col("norm").isNotNull()) \
        .distinct().withColumn("_exists", F.lit(True))
    reg = reg.join(existing, "norm", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    fields_ok = F.col("_name_ok") & F.col("_email_ok") & F.col("_phone_ok")
    winners = (reg.filter(fields_ok & ~F.col("_exists")).groupBy("norm")
               .agg(F.min("seq").alias("_winner")))
    reg = reg.join(winners, "norm", "left")
    taken = F.col("_email_ok") & (F.col("_exists") | (F.col("_winner") < F.col("seq")))
    errors = F.array_sort(F.array_compact(F.array(
        F.when(~F.col("_name_ok"), F.lit("name")), F.when(~F.col("_email_ok"), F.lit("email")),
        F.when(~F.col("_phone_ok"), F.lit("phone")), F.when(taken, F.lit("email_taken")))))
    # All three results come from these rows, so they are worked out once.
    reg = cut_lineage(reg.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0))
    report = reg.select("seq", "accepted", "errors", unicode_trim("name").alias("name"),
                        F.col("norm").alias("email"), empty_to_null("phone").alias("phone"))
    base = id_base(users)
    new_users = (report.filter("accepted").join(reg.select("seq", "submitted_at"), "seq")
                 .select((F.lit(base) + F.col("seq")).alias("id"), "name", "email", "phone",
                         F.lit(False).alias("is_admin"), F.col("submitted_at").alias("created_at"),
                         F.lit(None).cast("timestamp").alias("updated_at")))
    rejected = report.filter(~F.col("accepted")).select("seq", "errors")
    return Registrations(report=report, new_users=new_users, rejected=rejected)


def profile_edits(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Profile requests for existing users, with their validity."""
    ids = users.select(F.col("id").alias("user_id"))
    return (requests.filter(F.col("op") == "profile").join(ids, "user_id", "left_semi")
            .withColumn("valid", name_valid("name") & phone_valid("phone")))


def update_customers(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each user takes the trimmed name and phone of its latest valid profile
    request; other columns never change.  Returns the new users table with a
    ``changed`` flag."""
    latest = (profile_edits(requests, users).filter("valid").groupBy("user_id")
              .agg(F.max_by(F.struct(unicode_trim("name").alias("name"),
                                     empty_to_null("phone").alias("phone")), F.col("seq")).alias("e")))
    out = users.join(latest, users["id"] == latest["user_id"], "left")
    changed = F.col("e").isNotNull()
    return out.select(*[c for c in users.columns if c not in ("name", "phone")],
                      F.when(changed, F.col("e.name")).otherwise(users["name"]).alias("name"),
                      F.when(changed, F.col("e.phone")).otherwise(users["phone"]).alias("phone"),
                      changed.alias("changed"))


def apply_account_requests(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the whole account log: accepted registrations become users, then
    valid profile edits apply to the users that existed before the batch.

    Returns the new users table (with ``is_new``) and the rejected requests.
    """
    regs = import_customers(requests, users)
    updated = update_customers(requests, users).withColumn("is_new", F.lit(False))
    new_users = regs.new_users.withColumn("changed", F.lit(False)).withColumn("is_new", F.lit(True))
    table = updated.unionByName(new_users.select(*updated.columns))
    bad_profiles = profile_edits(requests, users).filter(~F.col("valid")).select(
        "seq", F.array_compact(F.array(F.when(~name_valid("name"), F.lit("name")),
                                       F.when(~phone_valid("phone"), F.lit("phone")))).alias("errors"))
    return table, regs.rejected.unionByName(bad_profiles)


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Users whose stored e-mails coincide once normalized; the lowest id keeps.

    Group sizes come from an aggregate joined back, so one very common
    address is counted with partial aggregation instead of in one window.
    """
    u = users.select(F.col("id").alias("user_id"), "email",
                     normalize_email("email").alias("normalized_email"))
    groups = (u.groupBy("normalized_email")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("user_id").alias("_keeper"))
              .filter(F.col("group_size") >= 2))
    return u.join(groups, "normalized_email").select(
        "user_id", "email", "normalized_email", "group_size",
        (F.col("user_id") == F.col("_keeper")).alias("keeper"))


@dataclass(frozen=True)
class MergedAccounts:
    """One report row per remaining account, and the new users and orders tables."""

    report: DataFrame
    users: DataFrame
    orders: DataFrame


def merge_accounts(users: DataFrame, orders: DataFrame) -> MergedAccounts:
    """Make one account of those whose e-mails coincide once normalized.

    The lowest id stays, with its own name and admin flag, and takes over the
    orders of the others.  Its phone is the first one that any of them has, by id.
    Guest orders and those of unknown users stay as they are.
    """
    phone = F.when(F.col("phone") != "", F.struct("id", "phone"))
    groups = cut_lineage(users.groupBy(normalize_email("email").alias("email")).agg(
        F.min("id").alias("user_id"), F.min(phone)["phone"].alias("phone"), F.array_sort(F.collect_set("id")).alias("ids")))
    merged = groups.select("user_id", "email", "phone", F.array_remove("ids", F.col("user_id")).alias("merged_ids"))
    others = [c for c in users.columns if c not in ("id", "email", "phone")]
    remaining = merged.join(users.select(F.col("id").alias("user_id"), *others), "user_id")

    moved = merged.select(F.col("user_id").alias("_keeper"), F.explode("merged_ids").alias("_merged"))
    new_orders = left_join_nullable(orders, moved, "user_id", "_merged", salt="id").withColumn("user_id", F.coalesce("_keeper", "user_id")).select(*orders.columns)
    new_orders = cut_lineage(new_orders)
    counts = new_orders.filter("user_id is not null").groupBy("user_id").agg(F.count("*").alias("orders"))
    report = remaining.join(counts, "user_id", "left").select(
        "user_id", "email", "name", "is_admin", "phone", "merged_ids", F.coalesce("orders", F.lit(0)).alias("orders"))
    return MergedAccounts(report, remaining.withColumnRenamed("user_id", "id").select(*users.columns), new_orders)


def standardize_contacts(account_requests: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Apply the phone and CEP input masks and flag values that stay invalid."""
    phones = account_requests.filter(F.col("phone").isNotNull()).select(
        F.lit("account_requests").alias("source"), F.col("seq").alias("source_key"),
        F.lit("phone").alias("kind"), F.col("phone").alias("raw"),
        mask_phone("phone").alias("standardized"))
    phones = phones.withColumn("valid", phone_valid("standardized"))
    ceps = distinct_events(cart_events.filter(F.col("cep").isNotNull()).select("event_id", "cep")).select(
        F.lit("cart_events").alias("source"), F.col("event_id").alias("source_key"),
        F.lit("cep").alias("kind"), F.col("cep").alias("raw"), mask_cep("cep").alias("standardized"),
        (F.length(digits_only("cep")) == 8).alias("valid"))
    return phones.unionByName(ceps)


# --------------------------------------------------------------------------- jobs over a folder


def run_import_customers(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    users = read_table(spark, base_dir, "shop_users")
    result = import_customers(read_table(spark, base_dir, "account_requests"), users)
    return write_tables({"shop_users": users.unionByName(result.new_users), "rejected_account_requests": result.rejected,
                         "import_customers_report": result.report}, target_dir, (base_dir,))["import_customers_report"]


def run_update_customers(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    users = read_table(spark, base_dir, "shop_users")
    out = update_customers(read_table(spark, base_dir, "account_requests"), users)
    return write_tables({"shop_users": out.select(*users.columns),
                         "update_customers_report": out.select("id", "name", "phone", "changed")}, target_dir, (base_dir,))["update_customers_report"]


def run_apply_account_requests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    users = read_table(spark, base_dir, "shop_users")
    table, rejected = apply_account_requests(read_table(spark, base_dir, "account_requests"), users)
    return write_tables({"shop_users": table.select(*users.columns), "rejected_account_requests": rejected,
                         "apply_account_requests_report": table.select("email", "name", "phone", "is_admin", "is_new")}, target_dir, (base_dir,))["apply_account_requests_report"]


def run_duplicate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_accounts(read_table(spark, base_dir, "shop_users"))


def run_merge_accounts(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    result = merge_accounts(read_table(spark, base_dir, "shop_users"), read_table(spark, base_dir, "shop_orders"))
    return write_tables({"shop_users": result.users, "shop_orders": result.orders,
                         "merge_accounts_report": result.report}, target_dir, (base_dir,))["merge_accounts_report"]


def run_standardize_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardize_contacts(read_table(spark, base_dir, "account_requests"),
                                read_table(spark, base_dir, "cart_events"))

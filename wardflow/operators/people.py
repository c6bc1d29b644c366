"""Real persons behind repeated registrations, and what leaves the hospital about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import NORMALISED_SQL, normalised, stripped
from wardflow.operators.components import connected_components
from wardflow.operators.extract import MONEY_SUM, patient_measures
from wardflow.session import stored_table

#: Stands for an unknown date of birth.
PLACEHOLDER_BIRTH = "1900-01-01"
#: Patients that a combination of traits must have to be shown.
SMALLEST_GROUP = 5
TRAITS = ["birth_decade", "gender", "insurance_type"]


def person_ids(patients: DataFrame) -> DataFrame:
    """``patient_id, person_id`` for every patient; the person's id is its smallest patient id.

    Two registrations belong together when the birth date is equal and known
    and either the email or both names are equal, and so do registrations that
    are connected through others. Names and emails are compared without
    surrounding white space and in lower case; without an ``@`` an email
    connects nobody.

    All rows with one email or name are tied to the smallest of them, so a
    value that very many rows share adds one link a row.
    """
    born = patients.where(f"date_of_birth != DATE'{PLACEHOLDER_BIRTH}'").select(
        "patient_id", "date_of_birth", normalised(F.col("email")).alias("email"),
        normalised(F.col("first_name")).alias("first"), normalised(F.col("last_name")).alias("last"))
    shared = [born.where("contains(email, '@')").select(
                  "patient_id", "date_of_birth", F.array("email").alias("identity")),
              born.where("first IS NOT NULL AND last IS NOT NULL").select(
                  "patient_id", "date_of_birth", F.array("first", "last").alias("identity"))]
    identities = shared[0].unionByName(shared[1])
    first = stored_table(identities.groupBy("date_of_birth", "identity").agg(
        F.min("patient_id").alias("a"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "identities")
    links = identities.join(first, ["date_of_birth", "identity"]).select("a", F.col("patient_id").alias("b"))
    people = connected_components(links)
    return patients.select("patient_id").join(
        people.select(F.col("node").alias("patient_id"), F.col("root").alias("person_id")), "patient_id", "left").select(
            "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"))


def person_billing(people: DataFrame, billing: DataFrame) -> DataFrame:
    """Registrations and billing totals of every person in ``people`` (see :func:`person_ids`).

    Bills are summed per patient before they meet the persons. Persons without
    a bill have NULL measures.
    """
    return people.join(patient_measures(billing), "patient_id", "left").groupBy("person_id").agg(
        F.count("*").alias("registrations"), F.sum("num_bills").alias("num_bills"),
        F.sum("lifetime_billed").cast(MONEY_SUM).alias("lifetime_billed"),
        F.sum("outstanding_balance").cast(MONEY_SUM).alias("outstanding_balance"),
        F.max("last_claim_date").alias("last_claim_date"))


def master_records(patients: DataFrame, people: DataFrame) -> DataFrame:
    """One record per person of ``people`` (see :func:`person_ids`) with the latest known value of every detail.

    Each detail is taken on its own from the latest registration that has it.
    Blank text, an email without ``@``, a phone number without ten digits (or
    eleven that begin with 1) and the placeholder birth date are no values.
    Phone numbers are all written the same way.
    """
    email, digits = normalised(F.col("email")), F.regexp_replace("phone", "[^0-9]", "")
    ten = F.when(F.length(digits) == 10, digits).when(digits.rlike("^1[0-9]{10}$"), F.substring(digits, 2, 10))
    written = {name: F.nullif(stripped(F.col(name)), F.lit("")) for name in ("first_name", "last_name", "city")}
    details = {
        "first_name": written["first_name"], "last_name": written["last_name"],
        "email": F.when(F.contains(email, F.lit("@")), email),
        "phone": F.regexp_replace(ten, "^(...)(...)", "+1-$1-$2-"),
        "date_of_birth": F.nullif(F.col("date_of_birth"), F.lit(PLACEHOLDER_BIRTH).cast("date")),
        "gender": normalised(F.col("gender")), "city": written["city"],
        "insurance_type": normalised(F.col("insurance_type"))}
    latest = [F.max(F.when(value.isNotNull(), F.struct("registered_at", "patient_id", value.alias("value"))))["value"]
              .alias(name) for name, value in details.items()]
    return patients.join(people, "patient_id").groupBy("person_id").agg(F.count("*").alias("registrations"), *latest)


def deidentified(patients: DataFrame, billing: DataFrame, secret: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Billing measures per patient without identities.

    ``patient_key`` is a digest that only the holder of ``secret`` can link to
    a patient id. Birth decade, gender and insurance type are shown together
    if at least ``smallest`` patients have the same three values, else not at all.
    """
    if not secret:
        raise ValueError("a secret is needed, since patient ids can be guessed from plain digests")
    key = F.sha2(F.concat(F.lit(f"{secret}:"), F.col("patient_id").cast("string")), 256)
    traits = patients.select(
        "patient_id", key.alias("patient_key"), (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("birth_decade"),
        normalised(F.col("gender")).alias("gender"), normalised(F.col("insurance_type")).alias("insurance_type"))
    common = traits.groupBy(*TRAITS).count().where(F.col("count") >= smallest).select(
        *[F.col(name).alias(f"common_{name}") for name in TRAITS], F.lit(True).alias("common"))
    same = [F.col(name).eqNullSafe(F.col(f"common_{name}")) for name in TRAITS]
    return traits.join(common, same, "left").join(patient_measures(billing), "patient_id", "left").select(
        "patient_key", *[F.when(F.col("common"), F.col(name)).alias(name) for name in TRAITS],
        "num_bills", "lifetime_billed", "outstanding_balance")


# -- the same results in portable SQL (DuckDB dialect), used by the tests --------

_EMAIL, _FIRST, _LAST, _GENDER, _INSURANCE = (
    NORMALISED_SQL.format(name) for name in ("email", "first_name", "last_name", "gender", "insurance_type"))

_PEOPLE = f"""
WITH RECURSIVE known AS (
    SELECT patient_id, date_of_birth AS born, {_EMAIL} AS email, {_FIRST} AS first, {_LAST} AS last
    FROM patients WHERE date_of_birth <> DATE '{PLACEHOLDER_BIRTH}'
), links AS (
    SELECT a.patient_id AS a, b.patient_id AS b FROM known a JOIN known b
    ON a.born = b.born AND a.email = b.email AND contains(a.email, '@')
    UNION SELECT a.patient_id, b.patient_id FROM known a JOIN known b
    ON a.born = b.born AND a.first = b.first AND a.last = b.last
), reached(patient_id, other) AS (
    SELECT patient_id, patient_id FROM patients
    UNION SELECT r.patient_id, l.b FROM reached r JOIN links l ON l.a = r.other
), people AS (
    SELECT patient_id, MIN(other) AS person_id FROM reached GROUP BY patient_id
)"""

PERSON_BILLING_SQL = f"""{_PEOPLE}, registrations AS (
    SELECT person_id, COUNT(*) AS registrations FROM people GROUP BY person_id
), bills AS (
    SELECT person_id, COUNT(*) AS num_bills, SUM(amount_charged) AS charged,
           SUM(amount_charged - patient_paid - insurance_paid) AS outstanding, MAX(bill_date) AS last_claim_date
    FROM billing JOIN people USING (patient_id) GROUP BY person_id
)
SELECT person_id, registrations, num_bills, CAST(charged AS DECIMAL(28,2)) AS lifetime_billed,
       CAST(outstanding AS DECIMAL(28,2)) AS outstanding_balance, last_claim_date
FROM registrations LEFT JOIN bills USING (person_id)
"""

_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"


def _latest(value: str) -> str:
    return (f"(list({value} ORDER BY registered_at DESC NULLS LAST, patient_id DESC) "
            f"FILTER (WHERE {value} IS NOT NULL))[1]")


def _written(name: str) -> str:
    return f"nullif(trim({name}, ' ' || chr(9) || chr(10) || chr(13)), '')"


PATIENT_MASTER_SQL = f"""{_PEOPLE}, tidy AS (
    SELECT person_id, patient_id, registered_at, {_written("first_name")} AS first_name,
           {_written("last_name")} AS last_name, {_written("city")} AS city, {_GENDER} AS gender,
           {_INSURANCE} AS insurance_type, nullif(date_of_birth, DATE '{PLACEHOLDER_BIRTH}') AS date_of_birth,
           CASE WHEN contains({_EMAIL}, '@') THEN {_EMAIL} END AS email,
           CASE WHEN length({_DIGITS}) = 10 OR length({_DIGITS}) = 11 AND {_DIGITS} LIKE '1%'
                THEN '+1-' || {_DIGITS}[-10:-8] || '-' || {_DIGITS}[-7:-5] || '-' || {_DIGITS}[-4:] END AS phone
    FROM patients JOIN people USING (patient_id)
)
SELECT person_id, COUNT(*) AS registrations, {", ".join(f"{_latest(name)} AS {name}" for name in (
    "first_name", "last_name", "email", "phone", "date_of_birth", "gender", "city", "insurance_type"))}
FROM tidy GROUP BY person_id
"""

#: With ``{secret}`` in place of the caller's secret.
DEIDENTIFIED_SQL = f"""
WITH traits AS (
    SELECT patient_id, sha256('{{secret}}:' || patient_id) AS patient_key,
           CAST(year(date_of_birth) // 10 * 10 AS INTEGER) AS decade, {_GENDER} AS sex, {_INSURANCE} AS insurance,
           COUNT(*) OVER (PARTITION BY year(date_of_birth) // 10, {_GENDER}, {_INSURANCE}) >= {SMALLEST_GROUP} AS shown
    FROM patients
), bills AS (
    SELECT patient_id, COUNT(*) AS num_bills, SUM(amount_charged) AS charged,
           SUM(amount_charged - patient_paid - insurance_paid) AS outstanding
    FROM billing GROUP BY patient_id
)
SELECT patient_key, CASE WHEN shown THEN decade END AS birth_decade, CASE WHEN shown THEN sex END AS gender,
       CASE WHEN shown THEN insurance END AS insurance_type, num_bills,
       CAST(charged AS DECIMAL(28,2)) AS lifetime_billed, CAST(outstanding AS DECIMAL(28,2)) AS outstanding_balance
FROM traits LEFT JOIN bills USING (patient_id)
"""

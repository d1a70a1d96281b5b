"""Labelled secret candidates for training, made up by rule: no value is a real credential."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: What stands before a candidate, the candidate (``hex`` is a random string of
#: 64 hexadecimal digits, ``b64`` of letters and digits, ``num`` of digits), what
#: stands after it, the file path, and whether it is a secret.
FORMS = [
    ("token = \"", "left(hex, 40)", "\" and", "", 1),
    ("TOKEN: ", "left(hex, 32)", "\n", "config/app.yaml", 1),
    ("password=", "left(hex, 18)", " then", "", 1),
    ("\"password\": \"", "left(b64, 12)", "\",", "settings.json", 1),
    ("DB_PASSWORD=", "left(b64, 9)", "\n", ".env", 1),
    ("api_key: '", "left(b64, 24)", "'", "deploy/values.yaml", 1),
    ("secret = ", "left(b64, 40)", "\n", "src/client.py", 1),
    ("Authorization: Bearer ", "left(b64, 36)", "\n", "", 1),
    ("the ", "concat('AKIA', upper(left(b64, 16)))", " to", "", 1),
    ("aws_access_key_id = ", "concat('AKIA', upper(left(b64, 16)))", "\n", "", 1),
    (" with ", "concat('ghp_', left(b64, 36))", " in", "", 1),
    ("key ", "concat('sk_live_', left(b64, 24))", ".", "", 1),
    ("postgres://app:", "left(b64, 14)", "@db/prod", "", 1),
    ("mysql://root:", "concat(left(b64, 7), '!', left(num, 2))", "@127.0.0.1:3306/shop", ".env", 1),
    ("https://build:", "left(hex, 20)", "@git.internal/site", "", 1),
    ("amqp://queue:", "concat('Winter', left(num, 4), '$')", "@broker", "config/app.yaml", 1),
    ("password = \"", "concat(left(b64, 5), ',', substr(b64, 6, 4), ';=:', substr(b64, 10, 5))", "\"", "", 1),
    ("'secret': '", "concat(left(b64, 6), ' ', substr(b64, 7, 6), ':', substr(b64, 13, 4))", "'", "settings.py", 1),
    ("postgres://user:", "concat('password', left(num, 1))", "@localhost/db", "", 0),
    ("redis://:", "concat('{cache_password_', left(num, 1), '}')", "@cache", "", 0),
    ("password: \"", "concat('Please enter the value of field ', left(num, 2))", "\"", "", 0),
    ("token = '", "concat('required, see section ', left(num, 1))", "'", "", 0),
    ("commit ", "left(hex, 40)", "\n", "", 0),
    ("sha256: ", "hex", "\n", "packages.lock", 0),
    ("checksum=", "left(hex, 32)", " ok", "", 0),
    ("md5 ", "left(hex, 32)", "  file", "", 0),
    ("integrity sha512-", "left(b64, 60)", "\"", "package-lock.json", 0),
    ("id ", "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 12))", " was", "", 0),
    ("and ", "left(num, 16)", " the", "", 0),
    ("card ", "left(num, 16)", ".", "", 0),
    ("order ", "left(num, 20)", " shipped", "", 0),
    ("see ", "concat('usr/share/doc/release_', left(num, 2), '/notes')", " for", "", 0),
    ("run ", "concat('test_customer_index_', left(num, 3))", " again", "tests/test_index.py", 0),
    ("of ", "concat('chapter-', left(num, 2), '-section-', substr(num, 3, 2))", " and", "", 0),
    ("token = \"", "concat('your_token_here_', left(num, 2))", "\"", "README.md", 0),
    ("password=", "concat('example_password', left(num, 1))", " or", "docs/setup.md", 0),
    ("the password is ", "concat('required_field_', left(num, 1))", " for", "", 0),
    ("at ", "concat('2024-01-', left(num, 2), '-10-', substr(num, 3, 2))", " the", "", 0),
]


def labelled_findings(spark: SparkSession, copies: int = 60) -> DataFrame:
    """``before, candidate, after, path, label``: each form with ``copies`` different values."""
    forms = spark.createDataFrame([(i, *f) for i, f in enumerate(FORMS)],
                                  "form int, before string, rule string, after string, path string, label int")
    rows = forms.selectExpr("*", f"explode(sequence(1, {copies})) AS copy").selectExpr(
        "*", "sha2(concat(form, ' ', copy), 256) AS hex",
        "regexp_replace(base64(unhex(sha2(concat(copy, ' ', form), 512))), '[+/=]', 'x') AS b64",
        "concat(abs(xxhash64(form, copy)) % 9000000000 + 1000000000, abs(xxhash64(copy, form)) % 9000000000 + "
        "1000000000) AS num")
    rule = " ".join(f"WHEN {i} THEN {rule}" for i, (_, rule, *_) in enumerate(FORMS))
    return rows.selectExpr("before", f"CASE form {rule} END AS candidate", "after", "path", "label")

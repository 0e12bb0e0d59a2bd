"""Rendering of drafts as MIME messages that an email client opens ready to send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.sinks.exports import is_plain_filename

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"
# The Base64 alphabet has no underscore, so the boundary cannot occur inside a MIME part.
_MIME_BOUNDARY = "=_order_part"
_MESSAGE_TEMPLATE = f"""\
To: %s
Subject: %s
X-Unsent: 1
MIME-Version: 1.0
Content-Type: multipart/mixed; boundary="{_MIME_BOUNDARY}"

--{_MIME_BOUNDARY}
Content-Type: text/html; charset=UTF-8
Content-Transfer-Encoding: base64

%s
--{_MIME_BOUNDARY}
Content-Type: application/pdf; name%4$s
Content-Transfer-Encoding: base64
Content-Disposition: attachment; filename%4$s

%5$s
--{_MIME_BOUNDARY}--
""".replace("\n", "\r\n")


def _encode_base64(column: str) -> Column:
    return F.translate(F.base64(F.col(column).cast("binary")), "\r\n", "")


def _wrap_lines(encoded: Column | str) -> Column:
    return F.regexp_replace(encoded, "(.{76})(?=.)", "$1\r\n")


def _encode_header_parameter(column: str) -> Column:
    """Return the text after a header parameter's name: a quoted or RFC 2231-encoded value."""
    escaped = F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))
    escaped = F.replace(escaped, F.lit("*"), F.lit("%2A"))
    quoted = F.when(
        F.col(column).rlike(r"\A[\w .,()+/-]*\z"), F.format_string('="%s"', column)
    )
    return quoted.otherwise(F.format_string("*=UTF-8''%s", escaped))


def messages(drafts: DataFrame) -> DataFrame:
    """Build each draft's MIME message, setting ``problem`` if it cannot be written to a file."""
    is_valid_base64 = F.col("pdf_base64").rlike(_BASE64_PATTERN) & (
        F.length("pdf_base64") % 4 == 0
    )
    with_headers = drafts.withColumns(
        {
            "eml_name": F.regexp_replace("file_name", r"\.pdf\z", ".eml"),
            "to_header": F.array_join("recipients", ", "),
            "subject_header": F.format_string(
                "=?UTF-8?B?%s?=", _encode_base64("subject")
            ),
        }
    )
    parts = [
        _wrap_lines(_encode_base64("mail_body")),
        _encode_header_parameter("file_name"),
        _wrap_lines("pdf_base64"),
    ]
    # Replace line breaks in contact values to prevent header injection.
    recipients = F.translate("to_header", "\r\n", "  ")
    problem = F.when(~is_valid_base64, "BAD_PDF").when(
        ~F.expr(is_plain_filename("eml_name")), "BAD_NAME"
    )
    return with_headers.select(
        "order_no",
        "eml_name",
        "to_header",
        "subject_header",
        F.expr("3L * length(btrim(pdf_base64, '=')) div 4 AS pdf_bytes"),
        F.format_string(_MESSAGE_TEMPLATE, recipients, "subject_header", *parts).alias(
            "eml_text"
        ),
        problem.alias("problem"),
    )

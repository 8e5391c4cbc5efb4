"""Brute-force Python reference implementations for plans that cannot be expressed in SQL."""

import hashlib
import json
import posixpath
import re
from collections import Counter
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from itertools import product
from string import ascii_uppercase
from types import SimpleNamespace
from urllib.parse import unquote

import pyarrow.parquet as pq

from tests.plain_readers import (
    ACCOUNT_COLUMNS,
    read_account_file,
    read_workbook,
    read_zip,
    group_cells_by_row,
)

PLANS = (
    "csv_account_load",
    "workbook_account_load",
    "multi_sheet_load",
    "fixed_width_account_load",
    "file_load_metrics",
    "file_lookup_load",
    "stream_csv_ingest",
    "read_banner_files",
    "read_headerless_files",
    "read_typed_columns",
    "read_all_sheets",
    "read_named_sheet",
    "header_schema_check",
    "workbook_append_tab",
    "unzip_archives",
    "decrypt_files",
    "unpack_nested_files",
    "drop_folder_landing",
    "drop_folder_ingest",
    "drop_folder_daily_run",
    "stream_drop_folder",
    "uri_parts",
    "layered_merge",
    "resolve_file_specs",
    "render_notices",
    "render_template_fields",
)
EXCEL_COLUMN_LETTERS = [
    "".join(c) for n in (1, 2, 3) for c in product(ascii_uppercase, repeat=n)
]


def fingerprint(content):
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def parse_server_time(text):
    if re.fullmatch(r"[0-9]{14}(\.[0-9]{1,6})?", text or ""):
        fields = [int(text[:4]), *(int(text[n : n + 2]) for n in range(4, 14, 2))]
        try:
            return datetime(*fields, int(text[15:].ljust(6, "0")))
        except ValueError:
            pass
    return None


def get_next_noon(timestamp):
    noon = datetime.combine(timestamp.date(), time(12))
    return noon if timestamp <= noon else noon + timedelta(days=1)


def fill(template, values):
    placeholder = re.compile(r"\{\{\s*([A-Za-z_]\w*)\s*\}\}", re.ASCII)
    return template and placeholder.sub(
        lambda match: str(values.get(match[1], "")), template
    )


def split_uri(uri, store_type):
    url, segments = re.split("[?#]", uri)[0], uri.split("/")
    if store_type in ("s3", "gcs") and "://" in url:
        return url.partition("://")[2].partition("/")[::2]
    if store_type == "gcs_blob" and len(segments) == 5:
        return unquote(segments[2]), unquote(segments[4])
    if store_type == "drive" and "/" in uri:
        return uri.partition("/")[::2]
    return ("", uri.lstrip("/")) if store_type == "local" else (None, None)


class BruteForceReference:
    """Reference implementation with one method per plan in ``PLANS``, yielding expected rows."""

    def __init__(self, data_dir, decrypt):
        self.unseal = cache(decrypt)
        self.table = cache(
            lambda name: [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ]
        )

    def _account_files(self, *layouts):
        files = self.table("account_files")
        return [file for file in files if file.layout in layouts or not layouts]

    def _records(self, *layouts, accept=lambda header: True):
        for file in self._account_files(*layouts):
            header, records = read_account_file(file.layout, file.content) or ([], [])
            for record_number, record in enumerate(
                records if accept(header) else (), start=1
            ):
                yield file, record_number, [
                    record.get(name) for name in ACCOUNT_COLUMNS
                ]

    def _customers(self, layout, required_cols):
        records = self._records(
            layout,
            accept=lambda header: required_cols <= {*header} <= {*ACCOUNT_COLUMNS},
        )
        for (
            file,
            n,
            (account, cycle, first_name, last_name, address, balance),
        ) in records:
            if account.strip():
                name = f"{first_name.strip()} {last_name.strip()[:100]}"
                yield (
                    file.file_id,
                    n,
                    account.strip(),
                ), cycle, name, address, (balance, file.file_date)

    def csv_account_load(self):
        required_cols = {"AccountNumber", "FirstName", "LastName", "Address"}
        for head, cycle, name, address, tail in self._customers("comma", required_cols):
            yield *head, cycle, 1042, name, address.encode(
                "utf-16le"
            ).hex().upper(), *tail

    def workbook_account_load(self):
        required_cols = {"AccountNumber", "FirstName", "LastName"}
        for head, cycle, name, address, tail in self._customers(
            "workbook", required_cols
        ):
            yield *head, name, 1042, cycle, address, *tail

    def fixed_width_account_load(self):
        for file, n, cells in self._records("fixed"):
            if cells[0]:
                yield file.file_id, n, *cells, file.file_date

    def file_load_metrics(self):
        for file in self._account_files():
            header, records = read_account_file(file.layout, file.content) or ([], [])
            if "AccountNumber" in header:
                num_valid = sum(
                    1 for record in records if record["AccountNumber"].strip()
                )
                yield file.file_id, file.layout, "loaded", len(records), num_valid, len(
                    records
                ) - num_valid
            else:
                yield file.file_id, file.layout, "rejected", 0, 0, 0

    def file_lookup_load(self):
        versions_by_account = {}
        for v in self.table("account_versions"):
            if v.valid_from:
                entry = (v.valid_from, v.version_id, v.credit_limit)
                versions_by_account.setdefault(v.account_number, []).append(entry)
        for file, n, cells in self._records():
            if account := (cells[0] or "").strip():
                as_of = datetime.combine(file.file_date, time(12))
                candidates = [
                    v for v in versions_by_account.get(account, ()) if v[0] <= as_of
                ]
                latest = max(candidates)[1:] if candidates else (None, None)
                yield file.file_id, n, (
                    "matched" if candidates else "unmatched"
                ), account, *latest

    def stream_csv_ingest(self):
        for file, _, cells in self._records(
            "comma", accept=lambda header: header == ACCOUNT_COLUMNS
        ):
            if account := cells[0].strip():
                yield file.file_id, file.file_date, account, cells[1], cells[4], cells[
                    5
                ], 1042

    def read_banner_files(self):
        return ((file.file_id, n, *cells) for file, n, cells in self._records("pipe"))

    def read_headerless_files(self):
        return ((file.file_id, n, *cells) for file, n, cells in self._records("tab"))

    def read_typed_columns(self):
        for file, n, (account, cycle, _, _, _, balance) in self._records("comma"):
            if None in (account, cycle, balance):
                continue
            texts, values = (cycle.strip(" "), balance.strip(" ")), [None, None]
            if (
                re.fullmatch("[+-]?[0-9]+", texts[0])
                and -(2**31) <= int(texts[0]) < 2**31
            ):
                values[0] = int(texts[0])
            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", texts[1]):
                rounded = Decimal(texts[1]).quantize(
                    Decimal("0.0001"), ROUND_HALF_UP, Context(200)
                )
                values[1] = rounded if abs(rounded) < 10**15 else None
            num_cast_errors = sum(
                text != "" and value is None for text, value in zip(texts, values)
            )
            yield file.file_id, n, account, *values, num_cast_errors

    def _workbooks(self):
        parsed = (
            (f.file_id, read_workbook(f.content))
            for f in self._account_files("workbook")
        )
        return [(file_id, sheets) for file_id, sheets in parsed if sheets is not None]

    def read_all_sheets(self):
        for file_id, sheets in self._workbooks():
            for index, (name, cells) in enumerate(sheets.items()):
                for (row, column), text in cells.items():
                    yield file_id, index, name, row, column, EXCEL_COLUMN_LETTERS[
                        column - 1
                    ], text

    def read_named_sheet(self):
        for file_id, sheets in self._workbooks():
            rows = [
                (n, row)
                for n, row in group_cells_by_row(sheets.get("Limits", {})).items()
                if n > 2
            ]
            for n, row in rows[1:-1]:
                header = rows[0][1]
                cells = dict(reversed(list(zip(header, row + [""] * len(header)))))
                yield file_id, n, *map(
                    cells.get, ("AccountNumber", "CreditLimit", "Note")
                )

    def multi_sheet_load(self):
        for file_id, sheets in self._workbooks():
            for name in {*list(sheets)[:1], "Daily", "Limits"} & set(sheets):
                rows = list(group_cells_by_row(sheets[name]).items())
                rows = (
                    [row for row in rows if row[0] > 2][:-1]
                    if name == "Limits"
                    else rows
                )
                header = rows[0][1] if rows else []
                if len({*header}) < max((len(row) for _, row in rows), default=0):
                    continue
                for n, row in rows[1:]:
                    cells = dict(zip(header, row + [""] * len(header)))
                    if account := cells.get("AccountNumber", "").strip():
                        values = map(cells.get, ("Balance", "CreditLimit", "Day 1"))
                        yield file_id, name, n, account, *values

    def header_schema_check(self):
        for file in self._account_files("comma", "pipe", "workbook"):
            parsed = read_account_file(file.layout, file.content)
            if parsed is None:
                yield file.file_id, file.layout, None, None, "broken"
                continue
            unknown = [name for name in parsed[0] if name not in ACCOUNT_COLUMNS]
            missing = [name for name in ACCOUNT_COLUMNS if name not in parsed[0]]
            status = (
                "missing_required" if {*missing} - {"Billingcycle", "Balance"} else "ok"
            )
            schema_diff = ",".join(unknown), ",".join(missing)
            yield file.file_id, file.layout, *schema_diff, (
                "unknown_column" if unknown else status
            )

    def workbook_append_tab(self):
        counts = Counter(
            posting.kind for posting in self.table("postings") if posting.kind
        )
        summary = ["kind", "row_count", *counts, *map(str, counts.values())]
        for file_id, sheets in self._workbooks():
            values_by_sheet = {
                name: list(cells.values()) for name, cells in sheets.items()
            }
            values_by_sheet[
                "Summary1" if "Summary" in values_by_sheet else "Summary"
            ] = summary
            for index, (name, cells) in enumerate(values_by_sheet.items()):
                yield file_id, index, name, len(cells), sum(map(len, cells))

    def _inbound(self):
        return [
            entry for entry in self.table("inbound_files") if entry.entry_type == "file"
        ]

    def unzip_archives(self):
        for file in self._inbound():
            if file.file_name.lower().endswith(".zip"):
                members = read_zip(file.content)
                if not members:
                    yield file.file_id, 0, None, None, None, (
                        "empty" if members == [] else "damaged"
                    )
                for n, (path, content) in enumerate(members or (), start=1):
                    yield file.file_id, n, path, *fingerprint(content), "ok"

    def decrypt_files(self):
        for file in self._inbound():
            if file.file_name.endswith(".gpg"):
                plaintext = self.unseal(file.content)
                name = posixpath.splitext(file.file_name)[0]
                yield file.file_id, name, (
                    "failed" if plaintext is None else "ok"
                ), *fingerprint(plaintext)

    def unpack_nested_files(self):
        def unpack(names, content):
            depth = len(names) - 1
            suffix = names[-1][-4:].lower()
            members = None
            if suffix == ".zip" and depth < 16:
                members = read_zip(content)
            elif suffix == ".gpg" and depth < 16 and self.unseal(content) is not None:
                members = [(names[-1][:-4], self.unseal(content))]
            if members is None:
                status = "failed" if suffix in (".zip", ".gpg") else "plain"
                yield "!".join(names), depth, status, *fingerprint(content)
            for name, member_content in members or ():
                yield from unpack([*names, name], member_content)

        for file in self._inbound():
            if file.content is not None:
                yield from (
                    (file.file_id, *item)
                    for item in unpack([file.file_name], file.content)
                )

    def _deliveries(self):
        """Yield (spec, file, unpacked objects) per match. Objects are None if unpacking fails."""
        for file in self._inbound():
            specs = [
                spec for spec in self.table("file_specs") if spec.feed == file.feed
            ]
            catch_all = [spec for spec in specs if spec.search_expr is None]
            matching_specs = [
                s
                for s in specs
                if s not in catch_all and re.search(s.search_expr, file.file_name)
            ]
            for spec in matching_specs or catch_all:
                items = (
                    read_zip(file.content)
                    if spec.unzip
                    else [(file.file_name, file.content)]
                )
                if items is not None:
                    items = [
                        (posixpath.basename(name), content) for name, content in items
                    ]
                if items is not None and spec.decrypt:
                    items = [
                        (posixpath.splitext(n)[0], self.unseal(c)) for n, c in items
                    ]
                failed = items is None or any(content is None for _, content in items)
                yield spec, file, None if failed else dict(items)

    def _landed(self, start=datetime(2020, 3, 26, 12), end=datetime.max):
        timestamped = [
            (parse_server_time(d[1].modify_text), d[1].file_id, d)
            for d in self._deliveries()
        ]
        in_window = sorted(
            (t for t in timestamped if t[0] and start < t[0] <= end),
            key=lambda t: t[:2],
        )
        landed = {}
        for modified_at, file_id, (spec, _, objects) in in_window:
            date = get_next_noon(modified_at).strftime(
                spec.output_date_format or "%Y-%m"
            )
            for name, content in (objects or {}).items():
                landed[spec.spec_id, date, name] = spec, file_id, content
        return [delivery for _, _, delivery in in_window], landed

    def _imported(self, spec, name, content):
        glob = (spec.unzipped_search_expr or spec.search_expr or "*").replace(".*", "*")
        match = re.fullmatch(
            ".*".join(map(re.escape, glob.split("*"))), name, re.DOTALL
        )
        parsed = (
            match
            and spec.do_import is not False
            and read_account_file("comma", content)
        )
        return parsed[1] if parsed else []

    def drop_folder_landing(self):
        for (spec_id, date, name), (spec, file_id, content) in self._landed()[
            1
        ].items():
            folder = spec.directory_pattern.replace("<date>", date).replace(
                "<type>", "csv"
            )
            yield spec_id, f"{folder.lstrip('/')}/{name}", file_id, *fingerprint(
                content
            )

    def drop_folder_ingest(self):
        for key, (spec, _, content) in self._landed()[1].items():
            for n, record in enumerate(self._imported(spec, key[2], content), start=1):
                yield *key, n, *map(record.get, ACCOUNT_COLUMNS)

    def drop_folder_daily_run(self):
        deliveries, landed = self._landed(
            datetime(2020, 4, 30, 12), datetime(2020, 5, 1, 12)
        )
        for spec in self.table("file_specs"):
            matched = [objects for s, _, objects in deliveries if s is spec]
            outputs = [
                (key[2], content)
                for key, (s, _, content) in landed.items()
                if s is spec
            ]
            row_count = sum(len(self._imported(spec, *item)) for item in outputs)
            status = "done" if matched else "skipped"
            yield spec.spec_id, len(matched), matched.count(None), len(
                outputs
            ), row_count, status

    def stream_drop_folder(self):
        for spec, file, objects in self._deliveries():
            date = get_next_noon(file.arrived_at).strftime(
                spec.output_date_format or "%Y-%m"
            )
            status, items = "failed" if objects is None else "landed", (
                objects or {}
            ).items()
            row_count = sum(len(self._imported(spec, *item)) for item in items)
            yield file.file_id, spec.spec_id, date, status, len(items), row_count

    def uri_parts(self):
        locations = {(row.uri, row.store_type) for row in self.table("bucket_objects")}
        return ((*location, *split_uri(*location)) for location in locations)

    def _settings(self):
        def deep_merge(base, override):
            if not (isinstance(base, dict) and isinstance(override, dict)):
                return override
            return {
                k: deep_merge(base.get(k), override[k]) if k in override else base[k]
                for k in base | override
            }

        def resolve_prod_config(config):
            sections = (config.get("DEFAULT"), config.get("PROD"))
            return deep_merge(
                *(section if isinstance(section, dict) else {} for section in sections)
            )

        for workflow in self.table("workflow_settings"):
            try:
                configs = [
                    json.loads(workflow.base_config),
                    json.loads(workflow.source_config),
                ]
            except (TypeError, ValueError):
                continue
            if all(isinstance(config, dict) for config in configs):
                yield workflow.workflow_id, deep_merge(
                    *map(resolve_prod_config, configs)
                )

    def layered_merge(self):
        type_names = {
            str: "string",
            bool: "boolean",
            list: "list",
            dict: "map",
            type(None): "null",
        }
        for workflow_id, settings in self._settings():
            queue = [("", settings)]
            for parent, entries in queue:
                for key, value in entries.items():
                    path = f"{parent}/{key.replace('~', '~0').replace('/', '~1')}"
                    if isinstance(value, dict) and value:
                        queue.append((path, value))
                        continue
                    serialized = json.dumps(
                        value, separators=(",", ":"), ensure_ascii=False
                    )
                    text = value if isinstance(value, str | None) else serialized
                    yield workflow_id, path, type_names.get(type(value), "number"), text

    def resolve_file_specs(self):
        def str_or_none(value):
            return value if isinstance(value, str) else None

        for workflow_id, settings in self._settings():
            specs = settings.get("file_specs")
            for name, overrides in specs.items() if isinstance(specs, dict) else ():
                if isinstance(overrides, dict):
                    spec = {"output_date_format": "%Y-%m-%d"} | settings | overrides
                    patterns = str_or_none(spec.get("search_expr")), str_or_none(
                        spec["output_date_format"]
                    )
                    flags = (
                        spec.get(key) is True for key in ("unzip", "decrypt", "import")
                    )
                    yield workflow_id, name, *patterns, *flags, str_or_none(
                        overrides.get("directory_pattern")
                    )

    def _notices(self):
        for notice in self.table("notices"):
            named_params = (
                p for p in notice.params or () if p and p["param_name"] is not None
            )
            yield notice, {
                param["param_name"]: param["param_value"] for param in named_params
            }

    def render_notices(self):
        for notice, values in self._notices():
            texts = [notice.subject, notice.body]
            for _ in range(2 if notice.params else 1):
                texts = [fill(text, values) for text in texts]
            yield notice.notice_id, notice.recipient, *texts

    def render_template_fields(self):
        for notice, values in self._notices():
            for index, name in enumerate(notice.attachments or ()):
                yield notice.notice_id, "attachments", str(index), fill(name, values)
            for name, value in values.items():
                yield notice.notice_id, "params", name, fill(value, values)

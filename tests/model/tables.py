"""Load a directory of Parquet tables as input for the reference model."""

from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import loads, schemas, values


class Tables:
    def __init__(self, path):
        self.path = str(path)
        self._rows = {}

    def rows(self, name):
        if name not in self._rows:
            records = pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
            self._rows[name] = [SimpleNamespace(**record) for record in records]
        return self._rows[name]

    def trees(self):
        """Return Kafka records whose payload is a JSON object, each paired with the parsed, unnormalized payload."""
        return [
            (r, parsed)
            for r in self.rows("kafka_records")
            if (parsed := values.parse_payload(r.payload)) is not None
        ]

    def kafka(self):
        records = sorted(self.rows("kafka_records"), key=lambda r: r.record_id)
        return [
            loads.make_routed_message(
                r.record_id, r.payload, r.create_time, r.landed_at, r
            )
            for r in records
        ]

    def pubsub(self, once=True):
        rows = sorted(self.rows("pubsub_messages"), key=lambda r: r.message_id)
        rows = {r.message_id: r for r in rows}.values() if once else rows
        return [
            loads.make_routed_message(
                r.message_id, r.payload, r.publish_time, r.publish_time, r
            )
            for r in rows
        ]

    def failed(self):
        return [
            loads.Message(
                r.insert_id,
                values.normalize_payload(r.row_json, False),
                r.event_time,
                r.failed_at,
                r.table_name,
                r,
            )
            for r in sorted(self.rows("failed_inserts"), key=lambda r: r.insert_id)
        ]

    def catalog(self):
        return schemas.Catalog(self.rows("dest_fields"))

    def ingested(self, messages=None, scope=("reinserted",)):
        """Ingest messages (Kafka by default) into the declared tables. Return them with outcomes set, plus the catalog."""
        messages = self.kafka() if messages is None else messages
        return messages, loads.ingest(messages, self.rows("dest_fields"), scope)

"""Apply amendments to the originally filed records.

A record's latest amendment takes precedence, regardless of when the record was filed. A withdrawal deletes all
of its rows. Any other kind is an upsert that leaves exactly one row with the amendment's fields.
"""

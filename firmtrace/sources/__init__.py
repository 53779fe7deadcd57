"""Inputs: directory tables, fetched responses, landed snapshots, the group-map CSV."""

"""Readers for landed snapshots, manifests, zone documents and dimensions."""

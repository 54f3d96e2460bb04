"""Writers: tables, partner files, quarantine and file manifests."""

{{strict_catalog}}

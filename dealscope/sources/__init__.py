"""sources of dealscope."""

"""Payment validation against the tax office's daily whitelist of registered bank accounts."""

select distinct ticket_id, true as has_mail from mail_messages
where contains(lower(to_emails), 'stop-payment@finance.example.test')
   or contains(lower(to_emails), 'recon.desk@finance.example.org')
